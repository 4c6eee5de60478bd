"""Sandbox runs of the streaming jobs on an export; each stops once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from cutbook.jobs.loading import night_after
from cutbook.schemas import STAGED_COLUMNS
from cutbook.scratch import new_scratch_path
from cutbook.sources import tables
from cutbook.streaming.cuts import ChangeFeed, NetFlowDashboard
from cutbook.streaming.landing import watch_landing
from cutbook.streaming.loads import CompletenessPolicy, whole_loads
from cutbook.streaming.rows import FaultMonitor, StagedTable
from cutbook.streaming.runner import StreamingTable, raw_stream


def stream_ingest_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all pending cuts from the landing folder and return the updated history.

    Each new file is loaded and merged separately, since batching two cuts would hide the
    deletions between them. The resulting history matches that of the daily run.
    """
    landing = tables.landing(spark, folder)
    warehouse = tables.create_warehouse_from_export(spark, folder)
    watch_landing(landing, warehouse, night_after).awaitTermination()
    return warehouse.history.read().drop("version_id", "_batch_id", "_loaded_at")


def stream_stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw stream into the staged table and return the result.

    The result matches the staging view regardless of arrival order or micro-batch boundaries.
    """
    return _drain_stream(StagedTable, spark, folder).select(*STAGED_COLUMNS)


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return all events that the change feed publishes for the cuts in raw.

    Consumers receive only each cut's changes, with the amount and hash before and after, so they
    do not need to diff full cuts.
    """
    return _drain_stream(ChangeFeed, spark, folder, whole_loads)


def stream_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all cuts in raw and return the final net flow dashboard.

    It reflects only the latest cut, so superseded values and deleted movements are excluded.
    """
    return _drain_stream(NetFlowDashboard, spark, folder, whole_loads)


def stream_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw rows and return the data quality monitor's counts per load day.

    Rows are counted before filtering, so a drop in feed quality is visible immediately.
    """
    return _drain_stream(FaultMonitor, spark, folder)


def _drain_stream(
    kind: type[StreamingTable],
    spark: SparkSession,
    folder: str,
    *complete: CompletenessPolicy
) -> DataFrame:
    table = kind(spark, new_scratch_path(spark, "stream"), *complete)
    table.follow(
        raw_stream(spark, tables.export_path(folder, tables.RAW))
    ).awaitTermination()
    return table.read()
