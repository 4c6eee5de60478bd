"""Array column expressions whose cost is roughly linear in the row size."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), body)[0]


def running_totals(sizes: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes, doubling the stride on each pass."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals, lambda x, i: x + F.coalesce(F.get(totals, i - stride), F.lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        )

    return let(sizes, compute_prefix_sums)


def covered_positions(spans: Column) -> Column:
    """Return the distinct positions covered by an array of non-empty [start, end) spans."""
    span_positions = F.transform(
        spans, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.array_distinct(F.flatten(span_positions))
