"""Detect skewed keys by sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cutbook.scratch import materialize_with_metrics

# Any task can handle this many rows for one key on top of its normal load.
SKEW_THRESHOLD_ROWS = 5_000
# A key at the skew threshold appears about ten times in a sample of this fraction.
SAMPLE_FRACTION = 10 / SKEW_THRESHOLD_ROWS


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, preferring AQE's initial count if set."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def sample_keys(df: DataFrame) -> DataFrame:
    """Sample rows for `hot_keys`. Call this before any expensive key derivation."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def hot_keys(sample: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Return keys that would fill over half an average partition (at most two per partition)."""
    row_count = F.col("count")
    metric_exprs = {"sampled": F.sum(row_count), "largest": F.max(row_count)}
    counts, metrics = materialize_with_metrics(
        sample.groupBy(*keys).count(), metric_exprs
    )
    threshold = max(
        SKEW_THRESHOLD_ROWS * SAMPLE_FRACTION,
        metrics["sampled"] / get_shuffle_partition_count(sample) / 2,
    )
    return (
        counts.where(row_count > threshold).collect()
        if metrics["largest"] > threshold
        else []
    )


def estimate_max_group_size(sample: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the full-table row count of the most frequent key from a `sample_keys` sample."""
    largest_group = sample.groupBy(*keys).count().orderBy(F.desc("count")).first()
    return round(largest_group["count"] / SAMPLE_FRACTION) if largest_group else 0
