"""Pagination, client lookups and point-in-time queries for the read service and auditors.

On a warehouse, pages and client lookups are served from the published current mart.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cutbook.jobs.publishing import export_by_date, publish_current
from cutbook.plans import comparisons, history, lookups, tracing
from cutbook.schemas import BUSINESS_COLUMNS, CURRENT_MART, VALIDITY_COLUMNS
from cutbook.scratch import new_scratch_path
from cutbook.sources import tables
from cutbook.sources.warehouse import Warehouse

OMNIBUS_ACCOUNT = "CLI0000007"
AUDIT_INSTANT = datetime(2025, 2, 10, 12, tzinfo=UTC)


def transactions_page(
    spark: SparkSession,
    folder: str,
    limit: int = lookups.DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of current transactions, ordered by client.

    Each row includes its position in the full table. Consecutive pages have no gaps or overlaps.
    """
    return lookups.transactions_page(
        tables.read_serving_table(spark, folder), limit, offset
    )


def transactions_by_client(
    spark: SparkSession, folder: str, client: str = OMNIBUS_ACCOUNT
) -> DataFrame:
    """Return a client's current transactions, warning with ClientNotFound if there are none.

    The id must match exactly, including case and whitespace.
    """
    return lookups.get_client_transactions(
        tables.read_serving_table(spark, folder), client
    )


def current_by_date_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the current transactions sorted by date, with null dates last.

    Reading the exported files in file name order yields the rows in `position` order.
    """
    return export_by_date(
        tables.read_open_versions(spark, folder), new_scratch_path(spark, "export")
    )


def state_as_of(
    spark: SparkSession, folder: str, instant: datetime = AUDIT_INSTANT
) -> DataFrame:
    """Return a snapshot of the transactions as of `instant`, to reproduce a past report.

    `instant` refers to the warehouse's system time, not a business date.
    """
    snapshot = history.get_state_as_of(tables.history(spark, folder), instant)
    return snapshot.select(
        "transaction_id", "version_id", *BUSINESS_COLUMNS, *VALIDITY_COLUMNS
    )


def changes_between(
    spark: SparkSession, folder: str, start: datetime = AUDIT_INSTANT, days: float = 7
) -> DataFrame:
    """Return the transactions added, corrected or deleted within `days` days after `start`.

    Only the start and end snapshots are compared, so changes that cancel out are omitted. The
    net diff explains why two runs of a report differ.
    """
    end = start + timedelta(days=days)
    return comparisons.changes_between(tables.history(spark, folder), start, end)


def page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay logged page requests on current data, returning each page's size, first and last row.

    Requests with a negative limit or offset are rejected and get no results.
    """
    requests = tables.read_requests(spark, folder)
    return lookups.answer_page_requests(
        requests, tables.read_serving_table(spark, folder)
    )


def serve_from_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay logged read service requests, returning a status, row count and total for each.

    Pages and client lookups are served from the published current mart, never from the history.
    For an export, the mart is first published to an isolated warehouse.
    """
    warehouse = Warehouse(spark, folder)
    if not warehouse.exists():
        publish_current(warehouse := tables.create_warehouse_from_export(spark, folder))
    current = warehouse.mart(CURRENT_MART).read()
    ledger = warehouse.ledger.read()
    return lookups.answer_requests(tables.read_requests(spark, folder), current, ledger)


def client_lookups_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct each logged client lookup's transaction count and total as of request time.

    Responses are not logged, so use this to determine what a client was shown.
    """
    requests = tables.read_requests(spark, folder)
    return lookups.answer_client_lookups(requests, tables.history(spark, folder))


def trace_client(
    spark: SparkSession, folder: str, client: str = OMNIBUS_ACCOUNT
) -> DataFrame:
    """Trace a client's rows through every layer, by date, to audit each transformation."""
    return tracing.trace_client(
        tables.raw(spark, folder), tables.history(spark, folder), client
    )


def layer_counts(
    spark: SparkSession, folder: str, client: str | None = None
) -> DataFrame:
    """Count rows per layer for each client, or a single client, to find where rows are dropped."""
    return tracing.count_rows_by_layer(
        tables.raw(spark, folder), tables.history(spark, folder), client
    )
