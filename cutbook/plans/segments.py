"""Segment clients by transaction behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cutbook.operators.learning import Centroids, nearest_centroid, refine_centroids
from cutbook.operators.ordering import with_row_number
from cutbook.operators.ranges import with_bucket_index
from cutbook.schemas import INFLOW
from cutbook.scratch import materialize

FEATURES = ("activity", "amount_level", "inflow_share")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in FEATURES)


def segment_clients(live_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each client's three features and k-means segment, weighting the features equally."""
    mean_abs_amount = F.try_divide(F.sum(F.abs("amount")), F.count("amount"))
    features_df = materialize(
        live_df.groupBy("id_cliente").agg(
            F.log1p(F.count("*")).alias("activity"),
            F.log1p(F.zeroifnull(mean_abs_amount)).alias("amount_level"),
            (F.count_if(F.col("type") == INFLOW) / F.count("*")).alias("inflow_share"),
        )
    )
    num_clients, *stddevs = features_df.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    if not num_clients:
        return features_df.withColumn("segment", F.lit(1))

    scaled_df = features_df.withColumns(
        {
            scaled_name: F.col(name) * (1 / stddev if stddev else 0.0)
            for scaled_name, name, stddev in zip(
                _SCALED_FEATURES, FEATURES, stddevs, strict=True
            )
        }
    )
    centroids = refine_centroids(
        scaled_df,
        _SCALED_FEATURES,
        _init_centroids(scaled_df, num_clients, num_segments),
    )
    return scaled_df.select(
        *features_df.columns,
        nearest_centroid(_SCALED_FEATURES, centroids).alias("segment"),
    )


def _init_centroids(
    scaled_df: DataFrame, num_clients: int, num_segments: int
) -> Centroids:
    """Choose initial centroids by splitting clients into quantile buckets along each feature.

    Returns the bucket means of the split with the lowest within-cluster sum of squares.
    """
    unpivoted_df = scaled_df.select(
        "*", F.posexplode(F.array(*FEATURES)).alias("measure", "value")
    )
    ranked_df = with_row_number(
        unpivoted_df, ["measure"], ["value", "id_cliente"], "place"
    )
    bucket_size, remainder = divmod(num_clients, num_segments)
    bucket_starts = [
        bucket * bucket_size + min(bucket, remainder) + 1
        for bucket in range(1, num_segments)
    ]
    buckets = (
        with_bucket_index(ranked_df, "band", F.col("place"), bucket_starts, LongType())
        .groupBy("measure", "band")
        .agg(
            F.array(*map(F.avg, _SCALED_FEATURES)).alias("centre"),
            (F.count("*") * sum(map(F.var_pop, _SCALED_FEATURES))).alias("scatter"),
        )
        .collect()
    )
    splits = [
        sorted(b for b in buckets if b.measure == index)
        for index in range(len(FEATURES))
    ]
    best_split = min(splits, key=lambda split: sum(bucket.scatter for bucket in split))
    return [bucket.centre for bucket in best_split]
