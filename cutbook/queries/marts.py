"""Queries for the staging layer, the marts and their summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cutbook.jobs.publishing import publish_staging
from cutbook.plans import events, marts, pivots
from cutbook.plans.history import compute_live_positions
from cutbook.schemas import EVENT_COLUMNS
from cutbook.sources import tables

# Names of the available funds, as normalized by staging.
FUNDS = (
    "renta fija",
    "renta variable",
    "mixto",
    "liquidez",
    "inmobiliario",
    "dólar global",
    "energía limpia",
    "pequeñas empresas",
)


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staging view, with one cleaned, hashed row per transaction and load.

    Unparseable values become null and their rows are kept. Rows without a client are dropped,
    and each load is deduplicated by transaction, keeping the last row.
    """
    return publish_staging(tables.raw(spark, folder))


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all open versions, the source for dashboards and lookups.

    If a corrupt history has two open versions of a transaction, both are returned.
    """
    return marts.build_current_transactions(tables.read_open_versions(spark, folder))


def history_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Label each client's first version as new and all later versions as corrected.

    Legacy reports count events this way. Prefer `history_by_transaction` for anything else. If the
    history has an `is_deleted` column, later versions with that flag set are labelled deleted.
    """
    labelled = events.label_by_client(
        tables.read_history_with_deletion_flag(spark, folder)
    )
    return labelled.select("version_id", *EVENT_COLUMNS)


def history_by_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Label all versions as new or corrected, and add a tombstone for each deletion.

    The stored history only closes a deleted version. The tombstone exposes the deletion as an
    auditable event and identifies the load that detected it.
    """
    return events.label_by_transaction(
        tables.history(spark, folder), tables.ledger(spark, folder)
    )


def insights_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize current transactions by product, fund and type, ranked by total amount.

    Movements with a null amount are counted, but excluded from the total and the average.
    """
    return marts.build_ranked_product_summary(tables.read_open_versions(spark, folder))


def insights_by_change(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transactions added, corrected and deleted by each load, in file order.

    A transaction that reappears after a deletion counts as added.
    """
    return marts.build_change_summary(history_by_transaction(spark, folder))


def insights_by_change_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per load using the `history_by_client` labels, to match legacy reports.

    Each client has one new event, and deletions are counted only if flagged in the history.
    """
    return marts.build_change_summary_by_client(
        tables.read_history_with_deletion_flag(spark, folder)
    )


def business_today(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product summary directly from the raw cuts, bypassing the stored history.

    It covers the versions left open after cleaning and applying all cuts, which makes it an
    independent check on the published summary.
    """
    return marts.build_product_summary(
        compute_live_positions(tables.raw(spark, folder))
    )


def product_fund_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count current movements by product and fund, to show where activity is concentrated."""
    return marts.compute_fund_volume(tables.read_open_versions(spark, folder))


def product_fund_matrix(
    spark: SparkSession, folder: str, funds: Sequence[str] = FUNDS
) -> DataFrame:
    """Pivot current movement counts into a product-by-fund heat map.

    Unlisted and missing funds each get a catch-all column, so every movement is counted. If
    `funds` is empty, every distinct fund value in the data gets its own column.
    """
    return pivots.pivot_by_fund(tables.read_open_versions(spark, folder), funds)
