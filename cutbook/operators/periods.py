"""Resolve overlapping periods to the one in effect at each point in time, per group.

Uses a segment tree to avoid collecting a group in one task or joining all overlapping pairs. Each
group's period boundaries are numbered, dividing its timeline into slots. Each period is decomposed
into O(log n) aligned blocks of slots, and each slot takes the highest rank among the O(log n)
blocks that contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.operators.joins import lookup_join
from cutbook.operators.ordering import nulls_last, with_lag_and_lead, with_row_number
from cutbook.scratch import materialize


def resolve_effective_periods(periods: DataFrame) -> DataFrame:
    """Return the maximal contiguous intervals where a period has the highest rank in its `group`.

    Input and output both have `group`, `rank`, `start` and an exclusive `end` (null if open-ended).
    Ranks must be unique within a group, and periods must be non-empty.
    """
    endpoints = periods.select(
        "group", "rank", F.explode(F.array("start", "end")).alias("at")
    )
    boundaries = materialize(endpoints.select("group", "at").distinct())
    slots = materialize(
        with_row_number(boundaries, ["group"], nulls_last("at"), "slot")
    )
    spans = lookup_join(endpoints, slots, ["group", "at"]).groupBy("group", "rank")
    spans = spans.agg(F.min("slot").alias("first"), F.max("slot").alias("after"))

    level = F.col("level")
    block_keys = ["group", "level", "block"]
    low = _block_index(F.col("first") - 1, level) + 1
    high = _block_index(F.col("after"), level)
    # Emit only unpaired edge blocks; sibling pairs between them are covered at the next level.
    unpaired = F.array_compact(
        F.array(F.when(low % 2 == 1, low), F.when(high % 2 == 1, high - 1))
    )
    block_ranks = spans.withColumn(
        "level", _explode_levels(F.col("after") - F.col("first"))
    )
    block_ranks = block_ranks.where(low < high).withColumn("block", F.explode(unpaired))
    block_ranks = block_ranks.groupBy(block_keys).agg(F.max("rank").alias("rank"))

    ancestors = slots.withColumn("level", _explode_levels(F.col("slot")))
    ancestors = lookup_join(
        ancestors.withColumn("block", _block_index(F.col("slot"), level)),
        block_ranks,
        block_keys,
    )
    slot_ranks = materialize(
        ancestors.groupBy("group", "slot", "at").agg(F.max("rank").alias("rank"))
    )
    changes = with_lag_and_lead(slot_ranks, ["group"], ["slot"], ["rank"])
    changes = changes.where(~F.col("rank").eqNullSafe(F.col("previous.rank")))
    intervals = with_lag_and_lead(
        materialize(changes.select(slot_ranks.columns)), ["group"], ["slot"], ["at"]
    )
    return intervals.where(F.col("rank").isNotNull()).select(
        "group", "rank", F.col("at").alias("start"), F.col("next.at").alias("end")
    )


def _block_index(slot: Column, level: Column) -> Column:
    return F.call_function("shiftright", slot, level)


def _explode_levels(size: Column) -> Column:
    """Generate one row per tree level whose blocks span at most `size` slots."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))
