"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cutbook.queries import (
    corrections,
    feed,
    lookups,
    marts,
    models,
    money,
    quality,
    runs,
    streams,
)

TOPICS = (runs, streams, marts, lookups, money, feed, quality, corrections, models)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
