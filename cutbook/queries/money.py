"""Cash flow, balances and suspicious movements."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cutbook.plans import clients, flows
from cutbook.sources import tables

MONTH_END_CLOSE = datetime(2025, 2, 1, tzinfo=UTC)


def net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current movements into inflows, outflows and net flow by day and product.

    Movements with a null date are excluded, and those with a null type do not affect the totals.
    """
    return flows.build_net_flow_report(tables.read_open_versions(spark, folder))


def net_flow_preview(spark: SparkSession, folder: str, rows: int = 10) -> DataFrame:
    """Return the first rows of the net flow report, with row numbers."""
    return flows.preview_net_flow(tables.read_open_versions(spark, folder), rows)


def flow_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the net flow chart legend: products sorted by name, with their series numbers."""
    return flows.flow_products(tables.read_open_versions(spark, folder))


def product_flow_series(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    """Build a net flow chart series for each product, or for a single product.

    A series includes only days with movements; `net_flow_trend` fills in the missing days.
    """
    return flows.build_product_series(tables.read_open_versions(spark, folder), product)


def net_flow_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative net flow per product.

    Days without movements are filled with 0, so a seven-row window always spans seven days.
    """
    return flows.compute_net_flow_trend(tables.read_open_versions(spark, folder))


def monthly_flow_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly cash flow by product and fund, with subtotals at every level."""
    return flows.compute_monthly_subtotals(tables.read_open_versions(spark, folder))


def top_merchants(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return each product's top merchants by outflow, with the number of clients who paid each."""
    return flows.get_top_merchants(tables.read_open_versions(spark, folder), count)


def restated_net_flow(
    spark: SparkSession, folder: str, close: datetime = MONTH_END_CLOSE
) -> DataFrame:
    """Find daily net flows restated since a period close, with their reported and current values.

    Later cuts can still correct, delete and backdate movements in a closed period.
    """
    return flows.find_restatements(tables.history(spark, folder), close)


def product_totals_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's movement count, client count and net amount as of every load."""
    return flows.compute_totals_at_each_load(
        tables.history(spark, folder), tables.ledger(spark, folder)
    )


def client_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute inflows, outflows and balance by client, product and fund."""
    return clients.compute_positions(tables.read_open_versions(spark, folder))


def client_running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Build each client's account statement: movements sorted by date, with a running balance.

    A statement spans all products, and movements with a null date sort last.
    """
    return clients.build_statements(tables.read_open_versions(spark, folder))


def quick_reversals(
    spark: SparkSession, folder: str, within_days: int = 7
) -> DataFrame:
    """Find movements that reverse a recent one: same position and amount, opposite direction.

    These pairs cancel out in the net flow, but overstate both inflows and outflows.
    """
    return clients.quick_reversals(
        tables.read_open_versions(spark, folder), within_days
    )


def amount_outliers(spark: SparkSession, folder: str, factor: int = 100) -> DataFrame:
    """Find outlier amounts that suggest unit errors.

    Amounts are compared with the median for their product and type, which is more robust to
    outliers than the mean.
    """
    return clients.amount_outliers(tables.read_open_versions(spark, folder), factor)
