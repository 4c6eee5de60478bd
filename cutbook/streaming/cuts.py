"""Streaming jobs that consume raw rows and process each cut (full snapshot) once it is complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.functions.hashing import hash_to_hex
from cutbook.jobs.progress import (
    get_applied_snapshots,
    get_pending_snapshots,
    build_progress_metadata,
)
from cutbook.operators.changes import diff_consecutive_snapshots, flatten_diff_columns
from cutbook.plans.cuts import (
    Cut,
    lookup_batch_id,
    list_cuts,
    stage_cuts,
    lookup_load_time,
)
from cutbook.plans.flows import net_flow
from cutbook.plans.staging import stage_load
from cutbook.schemas import AMOUNT_TYPE, TOTAL_TYPE, UNCHANGED
from cutbook.scratch import materialize
from cutbook.sources.stored import StoredTable
from cutbook.streaming.loads import CompletenessPolicy, CutFollower

_BASELINE_SCHEMA = f"transaction_id binary, row_hash binary, amount {AMOUNT_TYPE}"


class ChangeFeed(CutFollower):
    """An append-only change feed of new, corrected and deleted transactions.

    Snapshots must arrive in order. The latest one is stored as the baseline for the next diff.
    The baseline is a full snapshot, so it is kept in a table rather than in streaming state.
    """

    schema = (
        "_batch_id string, transaction_id string, event_type string, changed_at timestamp, "
        f"old_amount {AMOUNT_TYPE}, new_amount {AMOUNT_TYPE}, "
        "old_row_hash string, new_row_hash string"
    )

    def __init__(self, spark: SparkSession, path: str, complete: CompletenessPolicy):
        super().__init__(spark, path, complete)
        self.baseline = StoredTable(spark, f"{path}/baseline", _BASELINE_SCHEMA)

    def apply(self, raw_df: DataFrame) -> None:
        """Append change events for new snapshots, then update the baseline.

        Each table tracks its own progress, so a replay after a failure between the two writes
        only updates the baseline.
        """
        applied_snapshots = get_applied_snapshots(self.baseline)
        snapshots = get_pending_snapshots(applied_snapshots, list_cuts(raw_df))
        if not snapshots:
            return
        metadata = build_progress_metadata(applied_snapshots + snapshots)
        baseline_df = self.baseline.read()
        staged_df = materialize(
            stage_cuts(raw_df, snapshots).select(*baseline_df.columns, "cut_no")
        )
        if unpublished := get_pending_snapshots(
            get_applied_snapshots(self.table), snapshots
        ):
            events_df = _build_change_events(
                baseline_df,
                staged_df,
                snapshots,
                skip=len(snapshots) - len(unpublished),
            )
            self.table.append(events_df, metadata)
        self.baseline.replace(
            staged_df.where(F.col("cut_no") == len(snapshots)).drop("cut_no"), metadata
        )


class NetFlowDashboard(CutFollower):
    """Net flow per day and product for the latest snapshot, regardless of arrival order."""

    schema = (
        f"movement_date date, product string, total_entradas {TOTAL_TYPE}, "
        f"total_salidas {TOTAL_TYPE}, net_flow {TOTAL_TYPE}"
    )

    def apply(self, raw_df: DataFrame) -> None:
        """Overwrite the table if the input contains a newer snapshot than the published one.

        Each snapshot is complete, so aggregating it alone reflects all corrections and deletions.
        """
        applied_snapshots = get_applied_snapshots(self.table)
        latest = max(applied_snapshots + list_cuts(raw_df), default=None)
        if latest and latest not in applied_snapshots:
            self.table.replace(
                net_flow(stage_load(raw_df, latest.batch_id)),
                build_progress_metadata([latest]),
            )


def _build_change_events(
    baseline_df: DataFrame, staged_df: DataFrame, snapshots: list[Cut], skip: int
) -> DataFrame:
    """Build change events for each snapshot after the first `skip`. The baseline is snapshot 0."""
    combined_df = baseline_df.withColumn("cut_no", F.lit(0)).unionByName(staged_df)
    snapshot_no = F.col("cut_no")
    hash_columns = ("transaction_id", "old_row_hash", "new_row_hash")
    return (
        diff_consecutive_snapshots(
            combined_df, "transaction_id", "row_hash", len(snapshots), ["amount"]
        )
        .where((snapshot_no > skip) & (F.col("outcome") != UNCHANGED))
        .select(
            lookup_batch_id(snapshots, snapshot_no).alias("_batch_id"),
            "transaction_id",
            F.col("outcome").alias("event_type"),
            lookup_load_time(snapshots, snapshot_no).alias("changed_at"),
            *flatten_diff_columns("amount", "row_hash"),
        )
        .withColumns({name: hash_to_hex(name) for name in hash_columns})
    )
