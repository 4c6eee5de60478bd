"""Single-pass operators for top-N, deduplication, row duplication and surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutbook.operators.skew import get_shuffle_partition_count


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark applies a small limit on both sides of the shuffle, so a hot key shuffles at most `n`
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by `order`. Nulls in key columns compare as equal."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def duplicate_matching_rows(
    df: DataFrame, condition: Column, flag_col: str
) -> DataFrame:
    """Return all rows plus a copy of those matching `condition`; `flag_col` is true on copies."""
    flags = F.when(condition, F.lit([False, True])).otherwise(F.lit([False]))
    return df.withColumn(flag_col, F.explode(flags))


def assign_surrogate_keys(df: DataFrame, id_col: str, last_id: int) -> DataFrame:
    """Fill null IDs with unique values above `last_id`, without a shuffle. IDs may have gaps.

    The input must come from a shuffle into the session's partition count, n. Each partition then
    owns every n-th ID, so task failures and retries cannot produce duplicates. If the input is
    sorted, the IDs are also deterministic across retries.
    """
    num_partitions = get_shuffle_partition_count(df)
    partition_id = F.spark_partition_id()
    partition_error = F.raise_error(
        f"rows to be numbered are in more than {num_partitions} partitions"
    )
    offset = F.when(partition_id < num_partitions, partition_id).otherwise(
        partition_error
    )
    row_index = F.monotonically_increasing_id() % (1 << 33)
    return df.withColumn(
        id_col, F.coalesce(id_col, last_id + 1 + row_index * num_partitions + offset)
    )
