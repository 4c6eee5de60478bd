"""Cash flow aggregations and reports."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cutbook.functions.instants import is_open, is_valid_at
from cutbook.functions.money import (
    amount_if,
    signed_amount,
    signed_amount_or_null,
    total,
)
from cutbook.operators.ordering import nulls_last, with_row_number
from cutbook.operators.paging import paginate
from cutbook.operators.ranges import with_bucket_index
from cutbook.operators.rows import top_n_per_key
from cutbook.plans.cuts import (
    Cut,
    lookup_source_file,
    list_ledger_loads,
    lookup_load_time,
)
from cutbook.plans.history import to_validity_deltas, signed_delta
from cutbook.schemas import INFLOW, OUTFLOW, TOTAL_TYPE
from cutbook.scratch import materialize


def net_flow(movements: DataFrame) -> DataFrame:
    """Compute inflows, outflows and net flow per business date and product.

    A sum is null, not 0, if every movement contributing to it has a null amount.
    """
    return (
        _drop_null_dates(movements)
        .groupBy("movement_date", "product")
        .agg(
            F.sum(amount_if(INFLOW)).alias("total_entradas"),
            F.sum(amount_if(OUTFLOW)).alias("total_salidas"),
            F.sum(signed_amount_or_null()).alias("net_flow"),
        )
    )


def build_net_flow_report(live: DataFrame) -> DataFrame:
    """Return the net flow sorted by date, then product."""
    return net_flow(live).orderBy("movement_date", F.asc_nulls_last("product"))


def preview_net_flow(live: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows of the net flow report, with row numbers."""
    first_page = paginate(
        net_flow(live), ["movement_date", *nulls_last("product")], limit
    )
    return first_page.withColumn("position", F.col("position").cast("int"))


def flow_products(movements: DataFrame) -> DataFrame:
    """Return the products that have a net flow, numbered in name order as `series_no`."""
    products = _drop_null_dates(movements).select("product").dropna().distinct()
    numbered = with_row_number(materialize(products), [], ["product"], "series_no")
    return numbered.select(F.col("series_no").cast("int"), "product")


def build_product_series(live: DataFrame, product: str | None = None) -> DataFrame:
    """Build net flow chart data with a numbered series per product and a numbered point per day."""
    filtered = live if product is None else live.where(F.col("product") == product)
    return (
        net_flow(filtered)
        .withColumn("point_no", F.row_number().over(_product_date_window()))
        .join(flow_products(live), "product")
        .select("series_no", "product", "point_no", "movement_date", "net_flow")
    )


def compute_net_flow_trend(live: DataFrame) -> DataFrame:
    """Compute daily net flow per product with 7-day and cumulative sums, zero-filling date gaps."""
    day = F.col("movement_date")
    window = _product_date_window()
    daily_flow = (
        _drop_null_dates(live)
        .groupBy("product", day)
        .agg(total(signed_amount()).alias("net"))
        .withColumn(
            "quiet_days", F.zeroifnull(F.datediff(F.lead(day).over(window), day) - 1)
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "product",
            F.date_add(day, "later").alias("movement_date"),
            F.when(F.col("later") == 0, F.col("net")).otherwise(0).alias("net_flow"),
        )
    )
    running_total = F.sum("net_flow").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rolling_7d = F.sum("net_flow").over(window.rowsBetween(-6, 0))
    return daily_flow.withColumns(
        {
            "net_flow_7d": rolling_7d.cast(TOTAL_TYPE),
            "cumulative_net": running_total.cast(TOTAL_TYPE),
        }
    )


def compute_monthly_subtotals(live: DataFrame) -> DataFrame:
    """Roll up cash flow by month, product and fund; `grain` separates subtotals from null keys."""
    grains = F.lit(["fund", "product", "month", "total"])
    inflows = total(amount_if(INFLOW))
    outflows = total(amount_if(OUTFLOW))
    # Pre-aggregate at the finest grain so the rollup does not expand every input row four times.
    fund_totals = (
        _drop_null_dates(live)
        .groupBy(
            F.trunc("movement_date", "month").alias("month_start"), "product", "fund"
        )
        .agg(
            F.count("*").alias("movements"),
            inflows.alias("inflows"),
            outflows.alias("outflows"),
        )
    )
    subtotals = fund_totals.rollup("month_start", "product", "fund").agg(
        F.sum("movements").alias("transaction_count"),
        total(F.col("inflows")).alias("total_entradas"),
        total(F.col("outflows")).alias("total_salidas"),
        total(F.col("inflows") - F.col("outflows")).alias("net_flow"),
        F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
    )
    return subtotals.select("grain", *subtotals.columns[:-1])


def get_top_merchants(live: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` merchants by total outflow for each product."""
    payments = live.where(F.col("type") == OUTFLOW).dropna(
        subset=["amount", "commercial_name"]
    )
    merchants = payments.groupBy("product", "commercial_name").agg(
        F.sum("amount").alias("total_salidas"),
        F.count("*").alias("transaction_count"),
        F.count_distinct("id_cliente").alias("client_count"),
    )
    order_by = [F.desc("total_salidas"), "commercial_name"]
    ranked = top_n_per_key(merchants, ["product"], order_by, limit, "position")
    return ranked.select("product", "position", *merchants.columns[1:])


def find_restatements(history: DataFrame, period_close: datetime) -> DataFrame:
    """Find days before `period_close` whose net flow differs from what was reported at close."""
    was_reported = is_valid_at(period_close)
    is_current = is_open()
    closed_period_rows = history.where(
        F.col("movement_date") < period_close.astimezone(UTC).date()
    )
    return (
        closed_period_rows.where(was_reported | is_current)
        .groupBy("movement_date", "product")
        .agg(
            total(F.when(was_reported, signed_amount())).alias("reported_net"),
            total(F.when(is_current, signed_amount())).alias("current_net"),
        )
        .withColumn(
            "restatement",
            (F.col("current_net") - F.col("reported_net")).cast(TOTAL_TYPE),
        )
        .where(F.col("restatement") != 0)
    )


def compute_totals_at_each_load(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each product's transaction count, distinct clients and net amount as of every load.

    Rather than being repeated for every load at which it is valid, a version is added to running
    totals at the first such load and subtracted after the last. A client is counted while their
    running transaction count is above 0.
    """
    loads = list_ledger_loads(ledger)
    window = Window.partitionBy("product").orderBy("load_no")
    totals = _compute_deltas_per_load(history, loads).select(
        "product",
        "load_no",
        F.lead("load_no", default=len(loads) + 1).over(window).alias("next_change"),
        F.sum("movements").over(window).alias("transaction_count"),
        F.sum("clients").over(window).alias("client_count"),
        F.sum("net").over(window).cast(TOTAL_TYPE).alias("net_amount"),
    )
    return (
        totals.where(
            (F.col("transaction_count") > 0) & (F.col("load_no") <= len(loads))
        )
        .withColumn(
            "load_no", F.explode(F.sequence("load_no", F.col("next_change") - 1))
        )
        .select(
            lookup_source_file(loads, F.col("load_no")).alias("filename"),
            "product",
            lookup_load_time(loads, F.col("load_no")).alias("processed_at"),
            "transaction_count",
            "client_count",
            "net_amount",
        )
    )


def _compute_deltas_per_load(history: DataFrame, loads: Sequence[Cut]) -> DataFrame:
    """Compute the change in transaction count, client count and net amount per product and load."""
    boundaries = [load.at + timedelta(microseconds=1) for load in loads]
    deltas = with_bucket_index(
        to_validity_deltas(history),
        "loads_before",
        F.col("at"),
        boundaries,
        TimestampType(),
    )
    effective_load_no = (F.col("loads_before") + 1).alias("load_no")
    per_client = deltas.groupBy("id_cliente", "product", effective_load_no).agg(
        F.sum("step").alias("movements"),
        F.sum(signed_delta(signed_amount())).alias("net"),
    )
    running_count = F.sum("movements").over(
        Window.partitionBy("id_cliente", "product").orderBy("load_no")
    )
    client_count_delta = (running_count > 0).cast("int") - (
        running_count > F.col("movements")
    ).cast("int")
    return (
        per_client.withColumn("clients", client_count_delta)
        .groupBy("product", "load_no")
        .agg(*[F.sum(name).alias(name) for name in ("movements", "clients", "net")])
    )


def _drop_null_dates(movements: DataFrame) -> DataFrame:
    return movements.where(F.col("movement_date").isNotNull())


def _product_date_window() -> WindowSpec:
    """Return a per-product window over daily totals; the number of days bounds partition size."""
    return Window.partitionBy("product").orderBy("movement_date")
