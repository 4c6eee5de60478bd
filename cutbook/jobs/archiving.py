"""Limit the size of the raw layer by archiving whole load-month partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.functions.instants import load_month
from cutbook.plans.profiling import audit_row_counts
from cutbook.sources.warehouse import Warehouse, collect_monthly_loads


def import_raw(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Import external raw rows by load month, skipping loads already in the warehouse."""
    with_month_df = raw_df.withColumn("_load_month", load_month(F.col("_loaded_at")))
    missing_loads = collect_monthly_loads(with_month_df) - collect_monthly_loads(
        warehouse.all_rows()
    )
    warehouse.raw.imported.copy_from(with_month_df, missing_loads)


def archive_old_months(warehouse: Warehouse, keep_months: int = 1) -> list[str]:
    """Archive all but the latest `keep_months` months and return the archived months.

    Spark copies the data, then a single commit switches it from raw to the archive. A failure
    before that commit has no effect. The raw directories are left for the retention job.
    """
    if keep_months < 1:
        raise ValueError("the newest month must stay in raw")
    raw_df = warehouse.raw.read()
    loads = collect_monthly_loads(raw_df)
    old_months = sorted({month for month, _ in loads})[:-keep_months]
    to_archive_df = raw_df.where(F.col("_load_month").isin(old_months))
    warehouse.archive.copy_from(
        to_archive_df, {load for load in loads if load[0] in old_months}
    )
    return old_months


def count_audit(warehouse: Warehouse) -> DataFrame:
    """Reconcile each file's ledger row count against the rows in raw and the archive."""
    return audit_row_counts(
        warehouse.ledger.read(), warehouse.raw.read(), warehouse.archive.read()
    )


def get_monthly_inventory(warehouse: Warehouse) -> DataFrame:
    """Summarize the contents of the raw layer and the archive by load month."""
    raw_df = warehouse.raw.read().withColumn("stored_in", F.lit("raw"))
    archived_df = warehouse.archive.read().withColumn("stored_in", F.lit("archive"))
    return (
        raw_df.unionByName(archived_df)
        .groupBy(F.col("_load_month").alias("load_month"), "stored_in")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("_batch_id")).alias("batch_count"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )
