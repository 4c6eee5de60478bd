"""Join helpers that are efficient for small tables and safe for large or skewed ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_FIELD = 16


def estimate_size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of a flat table."""
    string_sizes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return F.sum(sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(rows.columns))))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a flat table and hint a broadcast or sort-merge join based on its measured size.

    Without a hint, Spark relies on its own estimate, which can be far too high or too low for a
    filtered or checkpointed table.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, {"size": estimate_size_in_bytes(rows)}
    )
    return (
        F.broadcast(materialized_df)
        if metrics["size"] <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key, using null-safe equality.

    Makes no assumptions about table sizes. Spark broadcasts `lookup_df` if its measured size is
    small, and otherwise shuffles both sides and splits skewed partitions. Skew splitting requires
    the join to read directly from two shuffles, which a plain join to an aggregate on the same keys
    does not do; the null-safe keys force a separate shuffle for `lookup_df`.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def shuffle_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for a lookup table that grows with `rows`.

    Neither side passes through the driver. Without runtime statistics, Spark would broadcast a side
    whose files are small, an estimate that ignores compression and rows added by exploding arrays.
    """
    return lookup_join(rows, lookup_df.hint("merge"), keys, how)
