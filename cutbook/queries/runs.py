"""Sandbox runs of the batch jobs on an export, each in an isolated warehouse.

To run a job on a real warehouse, call it from `cutbook.jobs` or use the command line. Sandbox runs
derive load timestamps from file names, so their results are reproducible. Each publishes to a
separate namespace to avoid replacing the production marts.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cutbook.jobs import archiving, history, publishing
from cutbook.jobs.daily import run_daily
from cutbook.jobs.loading import load_pending, night_after
from cutbook.plans.history import build_history_by_file_name
from cutbook.plans.migration import TEXT_RULES, rekey_history
from cutbook.schemas import CUT_COLUMNS, HISTORY_SCHEMA
from cutbook.scratch import new_scratch_path
from cutbook.sources import tables
from cutbook.sources.stored import StoredTable
from cutbook.sources.warehouse import VersionTable, Warehouse

ROLLBACK_INSTANT = datetime(2025, 2, 15, tzinfo=UTC)
FIRST_AUDITED_LOAD = datetime(2025, 3, 30, 2, tzinfo=UTC)
LAST_CLOSED_MONTH = date(2025, 1, 1)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on top of the export's ledger and history, and return the current mart.

    Files not yet in the ledger are loaded and merged sequentially. The job then rebuilds the
    marts and runs the quality checks.
    """
    warehouse = tables.create_warehouse_from_export(spark, folder)
    run_daily(tables.landing(spark, folder), warehouse, night_after, "daily_run_marts")
    return warehouse.mart(publishing.CURRENT_MART).read().drop("version_id")


def initial_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every file into an empty warehouse and return the change summary.

    The summary shows how many transactions each file added, corrected and deleted.
    """
    warehouse = tables.create_empty_warehouse(spark)
    run_daily(
        tables.landing(spark, folder), warehouse, night_after, "initial_run_marts"
    )
    summary = warehouse.mart(publishing.CHANGE_SUMMARY_MART).read()
    return summary.select("_source_file", "_batch_id", "event_type", "event_count")


def load_pending_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending cut files and return the new raw rows.

    All values are stored as strings and no rows are dropped, so malformed data and column type
    changes cannot fail a load, and raw can always be reprocessed.
    """
    warehouse = tables.create_warehouse_from_export(spark, folder)
    load_pending(tables.landing(spark, folder), warehouse, night_after)
    return warehouse.loaded_rows().select(
        "_source_file",
        "_row_index",
        *CUT_COLUMNS,
        "_batch_id",
        "_loaded_at",
        "_load_month",
    )


def snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge only the latest cut and return the updated history.

    Open versions missing from the cut are closed, and rows with no matching open version are
    inserted as new versions. Unchanged versions keep their existing lineage.
    """
    history_table = tables.create_warehouse_from_export(spark, folder).history
    history.merge_latest(history_table, tables.raw(spark, folder))
    return history_table.read().drop("version_id")


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all completed but unmerged loads and return the updated history.

    This recovers from runs interrupted between loading and merging. Loads are applied in load
    order, and those without a ledger entry are skipped.
    """
    warehouse = tables.create_warehouse_from_export(spark, folder)
    history.merge_pending_loads(
        warehouse.history, tables.raw(spark, folder), warehouse.ledger.read()
    )
    return warehouse.history.read().drop("version_id")


def rebuild_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the full history from raw and return it.

    Use this to reprocess data after the cleaning rules change. A single pass over all cuts
    produces the same versions as merging them sequentially.
    """
    history_table = tables.create_empty_warehouse(spark).history
    history.rebuild(history_table, tables.raw(spark, folder))
    return history_table.read().drop("version_id")


def history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the audit trail with all raw data and return it.

    Each change is a labelled row, and each deletion is a tombstone with the last known values.
    Every transaction therefore has exactly one open row, which holds its current state.
    """
    audit_trail = tables.create_empty_warehouse(spark).trail
    history.update_audit_trail(audit_trail, tables.raw(spark, folder))
    return audit_trail.read()


def replay_in_name_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and store the history in file name order, to correct for late and reloaded files.

    Validity ranges are bounded by file names, and only the latest load of each file is used.
    """
    repaired_table = StoredTable(spark, new_scratch_path(spark, "replay"))
    repaired_table.replace(build_history_by_file_name(tables.raw(spark, folder)))
    return repaired_table.read()


def rollback_snapshot(
    spark: SparkSession, folder: str, instant: datetime = ROLLBACK_INSTANT
) -> DataFrame:
    """Roll back the merges since `instant` and return the resulting history.

    Later versions are removed, and those closed by these merges are restored and marked `reopened`.
    """
    schema = f"{HISTORY_SCHEMA}, reopened boolean"
    history_table = VersionTable(spark, new_scratch_path(spark, "rollback"), schema)
    history_table.adopt(tables.export_path(folder, tables.HISTORY))
    history.roll_back(history_table, instant)
    return history_table.read()


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Fix all issues reported by `history_violations` and return the repaired history.

    Overlaps are resolved in favour of the newer version, so no transaction is double-counted.
    """
    history_table = tables.create_warehouse_from_export(spark, folder).history
    history.repair(history_table)
    return history_table.read()


def migrate_history_keys(
    spark: SparkSession, folder: str, column: str = "product", rule: str = "label"
) -> DataFrame:
    """Apply a new cleaning rule to a key column, then store and return the rekeyed history.

    The rule is `trimmed`, `name` (also lowercases) or `label` (also collapses spaces). Without this
    step, the first merge under a new rule would delete and reinsert every rekeyed transaction.
    """
    migrated_table = StoredTable(spark, new_scratch_path(spark, "migration"))
    migrated_table.replace(
        rekey_history(tables.history(spark, folder), {column: TEXT_RULES[rule]})
    )
    return migrated_table.read()


def publish_fund_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the heat map table, with one column per distinct fund value, and return its cells.

    Funds that differ only in case, accents or whitespace stay separate, exposing name variants.
    """
    warehouse = tables.create_warehouse_from_export(spark, folder)
    publishing.publish_fund_pivot(warehouse)
    return publishing.read_fund_pivot_cells(warehouse)


def monthly_balances(
    spark: SparkSession, folder: str, last_month: date = LAST_CLOSED_MONTH
) -> DataFrame:
    """Publish and return opening, closing and average daily balances by client, product and month.

    Months without movements are included because fees and interest still accrue.
    """
    return publishing.publish_balances(
        tables.create_warehouse_from_export(spark, folder), last_month
    )


def publish_marts(
    spark: SparkSession, folder: str, namespace: str = "export_marts"
) -> DataFrame:
    """Publish the four marts, then read them by name and return row counts and control totals.

    Each summary's control total must match that of its source mart.
    """
    publishing.publish_marts(
        tables.create_warehouse_from_export(spark, folder), namespace
    )
    return publishing.compute_control_totals(spark, namespace)


def archive_raw_months(
    spark: SparkSession, folder: str, keep_months: int = 1
) -> DataFrame:
    """Partition raw by load month, archive old partitions and report where each month is stored.

    Partitioning uses the load time because, unlike the business date, it is always valid.
    """
    warehouse = tables.create_empty_warehouse(spark)
    archiving.import_raw(warehouse, tables.raw(spark, folder))
    archiving.archive_old_months(warehouse, keep_months)
    return archiving.get_monthly_inventory(warehouse)


def ledger_count_audit(
    spark: SparkSession, folder: str, first_load: datetime = FIRST_AUDITED_LOAD
) -> DataFrame:
    """Reconcile each file's row count in the ledger with the rows in raw and the archive.

    `missing_rows` is 0 unless rows were lost or duplicated. A warehouse is audited as is. For an
    export, files are first loaded a day apart, and all but the latest month are archived.
    """
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        warehouse = tables.create_empty_warehouse(spark)
        landing = tables.landing(spark, folder)
        load_times = {
            name: first_load + timedelta(days=i)
            for i, name in enumerate(landing.names())
        }
        load_pending(landing, warehouse, load_times.__getitem__)
        archiving.archive_old_months(warehouse)
    return archiving.count_audit(warehouse)
