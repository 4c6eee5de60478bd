"""Approximate aggregations using mergeable sketches, whose size is independent of the row count.

Each task builds one sketch per group. When a group is a whole load, there would be too many
sketches for a single task to merge, so they are first merged within groups of partitions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions.money import from_cents, to_cents
from cutbook.plans.cuts import lookup_batch_id, list_cuts, stage_cuts
from cutbook.plans.staging import has_client
from cutbook.scratch import materialize

# Standard error of 0.8% on distinct counts.
HLL_LG_K = 14
# Rank error below 0.1%, with 99% confidence.
KLL_K = 4096
# Standard error of at most 0.004 on Jaccard similarity.
THETA_LG_K = 14

TASKS_PER_BUNDLE = 500
CUTS_PER_BLOCK = 32

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_clients(live: DataFrame) -> DataFrame:
    """Estimate distinct clients per month and product, merging the same sketches for totals."""
    grains = F.lit(["month_product", "month", "product", "total"])
    sketch = F.hll_sketch_agg(F.xxhash64("id_cliente"), HLL_LG_K)
    return (
        live.where(F.col("movement_date").isNotNull())
        .groupBy(F.trunc("movement_date", "month").alias("month_start"), "product")
        .agg(F.count("*").alias("movements"), sketch.alias("clients"))
        .cube("month_start", "product")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("movements").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
        )
        .select(
            "grain", "month_start", "product", "transaction_count", "client_estimate"
        )
    )


def estimate_amount_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per load and type.

    The sketch stores integer cents, so each estimate is an actual input amount, however large.
    """
    sketch = F.kll_sketch_agg_bigint(to_cents(F.col("amount")), KLL_K)
    estimates = [
        from_cents(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return (
        staged.where(F.col("amount").isNotNull())
        .groupBy("_batch_id", "type", _partition_group_id())
        .agg(F.count("*").alias("rows"), sketch.alias("part"))
        .groupBy("_batch_id", "type")
        .agg(
            F.sum("rows").alias("amount_count"),
            F.kll_merge_agg_bigint("part", KLL_K).alias("sketch"),
        )
        .select("_batch_id", "type", "amount_count", *estimates)
    )


def estimate_heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all clients with at least `min_share` of a load's rows, and none below half of that.

    The frequent-items sketch has an error of at most 3% of `min_share`, so a threshold halfway
    between the two bounds satisfies both.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_tracked = F.lit(math.ceil(100 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.trim("id_cliente"), max_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "part", max_tracked)
    top_clients = F.call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        raw.where(has_client())
        .groupBy("_batch_id", _partition_group_id())
        .agg(F.count("*").alias("rows"), sketch.alias("part"))
        .groupBy("_batch_id")
        .agg(F.sum("rows").alias("batch_rows"), merged_sketch.alias("sketch"))
        .select(
            "_batch_id",
            "batch_rows",
            F.inline(top_clients).alias("id_cliente", "row_estimate"),
        )
        .where(F.col("row_estimate") >= F.col("batch_rows") * (0.75 * min_share))
        .select("_batch_id", "id_cliente", "batch_rows", "row_estimate")
    )


def estimate_cut_overlap(raw: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity between the rows of each cut and every earlier cut.

    Rows are read once to build one sketch per cut, and only the sketches are compared. Each sketch
    is replicated per block of earlier cuts, which avoids shuffling it once per pair.
    """
    cuts = list_cuts(raw)
    content_sketch = F.theta_sketch_agg(
        F.xxhash64("transaction_id", "row_hash"), THETA_LG_K
    )
    sketches = materialize(
        stage_cuts(raw, cuts)
        .groupBy("cut_no", _partition_group_id())
        .agg(F.count("*").alias("rows"), content_sketch.alias("part"))
        .groupBy("cut_no")
        .agg(F.sum("rows"), F.theta_union_agg("part", THETA_LG_K))
    )
    block_id = F.floor(F.col("cut_no") / CUTS_PER_BLOCK)
    earlier = sketches.withColumn("block", block_id)
    later = sketches.withColumn("block", F.explode(F.sequence(F.lit(0), block_id)))
    # Restrict the intersection to the union's sample so that identical cuts score exactly 1.
    intersection = F.theta_intersection(
        F.theta_intersection("earlier", "later"), "either"
    )
    return (
        later.toDF("later_no", "later_rows", "later", "block")
        .join(earlier.toDF("earlier_no", "earlier_rows", "earlier", "block"), "block")
        .where(F.col("earlier_no") < F.col("later_no"))
        .withColumn("either", F.theta_union("earlier", "later", THETA_LG_K))
        .select(
            lookup_batch_id(cuts, F.col("earlier_no")).alias("earlier_batch_id"),
            lookup_batch_id(cuts, F.col("later_no")).alias("later_batch_id"),
            "earlier_rows",
            "later_rows",
            (
                F.theta_sketch_estimate(intersection)
                / F.theta_sketch_estimate("either")
            ).alias("similarity"),
        )
    )


def _partition_group_id() -> Column:
    return F.floor(F.spark_partition_id() / TASKS_PER_BUNDLE).alias("bundle")
