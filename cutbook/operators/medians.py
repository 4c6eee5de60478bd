"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutbook.operators.joins import broadcast_if_small, lookup_join

# Bits resolved per pass, so a group's histogram has at most 2**DIGIT_BITS rows.
DIGIT_BITS = 20


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    num_bits: int,
    weight: Column | None = None,
) -> DataFrame:
    """Return each key's `median`: the value at rank ceil(n / 2) among its n non-null values.

    Values must be integers in [0, 2**num_bits), and each row counts as `weight` occurrences.
    Uses radix selection: each pass counts the values by prefix and keeps the prefix that contains
    the median rank, so only bounded histograms are ever sorted.
    """
    weight = F.lit(1) if weight is None else weight
    values = df.select(
        *keys, value.cast("bigint").alias("_value"), weight.alias("_weight")
    )
    values = values.where(F.col("_value").isNotNull())
    key_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.sum("_count").over(key_window) + 1, 1)
    preceding_count = F.sum("_count").over(key_window.orderBy("median")) - F.col(
        "_count"
    )

    # `_place` is the median's rank among the values that share the prefix resolved so far.
    candidates = values.withColumn("_place", F.lit(None).cast("bigint"))
    for shift in reversed(range(0, num_bits, DIGIT_BITS)):
        prefix = F.shiftright("_value", shift)
        median_buckets = (
            candidates.groupBy(*keys, "_place", prefix.alias("median"))
            .agg(F.sum("_weight").alias("_count"))
            .withColumn("_place", F.coalesce("_place", median_rank) - preceding_count)
            .where(F.col("_place").between(1, F.col("_count")))
            .drop("_count")
        )
        if shift:
            joined_df = lookup_join(
                values, broadcast_if_small(median_buckets), keys, "inner"
            )
            candidates = joined_df.where(prefix == F.col("median"))
    return median_buckets.drop("_place")
