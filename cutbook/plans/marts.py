"""Current-state and summary marts for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.functions.money import exact_average
from cutbook.operators.ordering import nulls_last, with_row_number
from cutbook.plans.events import get_first_version_per_client, with_deletion_flag
from cutbook.schemas import BUSINESS_COLUMNS, CORRECTED, DELETED, NEW
from cutbook.scratch import materialize_with_metrics


def build_current_transactions(live_df: DataFrame, *lineage_columns: str) -> DataFrame:
    """Project the open versions to the serving schema, plus any `lineage_columns`."""
    return live_df.select(
        "version_id",
        "transaction_id",
        *BUSINESS_COLUMNS,
        *lineage_columns,
        "valid_from",
        F.col("valid_from").alias("last_updated_at"),
    )


def build_product_summary(live_df: DataFrame) -> DataFrame:
    """Compute the count, total and average per product, fund and type. Outflows are not negated."""
    return live_df.groupBy("product", "fund", "type").agg(
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        exact_average(F.col("amount")).alias("avg_amount"),
    )


def build_ranked_product_summary(live_df: DataFrame) -> DataFrame:
    """Return the product summary with a `position` by descending total amount, nulls first."""
    order_by = [-F.col("total_amount"), *nulls_last("product", "fund", "type")]
    summary_df, metrics = materialize_with_metrics(
        build_product_summary(live_df), {"rows": F.count("*")}
    )
    return with_row_number(summary_df, [], order_by, "position", metrics["rows"])


def build_change_summary(labelled_df: DataFrame) -> DataFrame:
    """Count events per load and event type."""
    return _count_events(labelled_df.withColumn("events", F.lit(1)))


def build_change_summary_by_client(history_df: DataFrame) -> DataFrame:
    """Compute `build_change_summary` for per-client labels without joining them to every version.

    All versions are counted as corrected or deleted, then each client's first version is
    reclassified as new.
    """
    load_columns = ["_batch_id", "_source_file"]
    flagged_df = with_deletion_flag(history_df)
    default_type = F.when(F.col("is_deleted"), DELETED).otherwise(CORRECTED)
    events_df = flagged_df.select(
        *load_columns, default_type.alias("event_type"), F.lit(1).alias("events")
    )
    count_deltas = F.create_map(default_type, F.lit(-1), F.lit(NEW), F.lit(1))
    adjustments_df = get_first_version_per_client(flagged_df).select(
        *load_columns, F.explode(count_deltas)
    )
    return _count_events(events_df.union(adjustments_df))


def compute_fund_volume(live_df: DataFrame) -> DataFrame:
    """Count transactions per product and fund, sorted by those columns."""
    volume_df = live_df.groupBy("product", "fund").agg(
        F.count("*").alias("transaction_count")
    )
    return volume_df.orderBy(F.asc_nulls_last("product"), F.asc_nulls_last("fund"))


def _count_events(events_df: DataFrame) -> DataFrame:
    return (
        events_df.groupBy("_batch_id", "_source_file", "event_type")
        .agg(F.sum("events").alias("event_count"))
        .where(F.col("event_count") > 0)
        .orderBy(F.asc_nulls_last("_source_file"), "event_type", "_batch_id")
    )
