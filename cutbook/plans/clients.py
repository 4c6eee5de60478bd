"""Client positions, statements and balances, plus reversal and outlier detection."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutbook.functions.money import (
    amount_if,
    from_cents,
    signed_amount,
    to_cents,
    total,
)
from cutbook.operators.joins import broadcast_if_small, lookup_join
from cutbook.operators.medians import lower_median
from cutbook.operators.ordering import nulls_last, with_running_totals
from cutbook.schemas import INFLOW, OUTFLOW, TOTAL_TYPE
from cutbook.scratch import materialize

# Bits needed to hold an 18-digit amount in cents.
_AMOUNT_BITS = 60


def compute_positions(live: DataFrame) -> DataFrame:
    """Aggregate inflows, outflows and balance per client, product and fund."""
    return live.groupBy("id_cliente", "product", "fund").agg(
        F.count("*").alias("transaction_count"),
        total(amount_if(INFLOW)).alias("total_entradas"),
        total(amount_if(OUTFLOW)).alias("total_salidas"),
        (total(amount_if(INFLOW)) - total(amount_if(OUTFLOW)))
        .cast(TOTAL_TYPE)
        .alias("balance"),
        F.min("movement_date").alias("first_date"),
        F.max("movement_date").alias("last_date"),
    )


def build_statements(live: DataFrame) -> DataFrame:
    """Number each client's movements in date order and add a running balance."""
    lines = with_running_totals(
        live.withColumn("signed_amount", signed_amount()),
        ["id_cliente"],
        [*nulls_last("movement_date"), "transaction_id", "version_id"],
        {"line_no": F.lit(1), "balance": F.col("signed_amount")},
    )
    balance = F.col("balance").cast(TOTAL_TYPE)
    return lines.select(
        "version_id", "id_cliente", "line_no", "movement_date", "signed_amount", balance
    )


def monthly_balances(live: DataFrame, last_month: date) -> DataFrame:
    """Compute monthly balances per client and product, from first activity through `last_month`.

    Movements are pre-aggregated by month, each weighted by the days it affects the balance. This
    avoids generating daily rows and limits each account's window to one row per month.
    """
    account_keys = ["id_cliente", "product"]
    day = F.col("movement_date")
    net = signed_amount()
    last_month_index = last_month.year * 12 + last_month.month - 1
    days_held = (F.datediff(F.last_day(day), day) + 1).cast("decimal(2,0)")
    active_months = (
        live.withColumn("active", F.year(day) * 12 + F.month(day) - 1)
        .where(day <= F.last_day(F.lit(last_month)))
        .groupBy(*account_keys, "active")
        .agg(
            F.count("*").alias("n"),
            F.sum(net).alias("net"),
            F.sum(net * days_held).alias("held"),
        )
    )
    window = Window.partitionBy(*account_keys).orderBy("active")
    month = F.col("month")
    fill_until = F.lead("active", default=last_month_index + 1).over(window) - 1
    closing_balance = F.sum("net").over(window).cast(TOTAL_TYPE)
    all_months = (
        active_months.withColumns({"closing": closing_balance, "until": fill_until})
        .withColumn("month", F.explode(F.sequence("active", "until")))
        .withColumn(
            "month_start", F.make_date(F.floor(month / 12), month % 12 + 1, F.lit(1))
        )
    )

    def zero_if_inactive(name: str) -> Column:
        return F.when(month == F.col("active"), F.col(name)).otherwise(0)

    opening_balance = (F.col("closing") - zero_if_inactive("net")).cast(TOTAL_TYPE)
    days = F.dayofmonth(F.last_day("month_start")).cast("decimal(2,0)")
    # The quotient has six decimals. With at most 31 days, that rounding cannot cross a half cent.
    avg_balance = F.round((opening_balance * days + zero_if_inactive("held")) / days, 2)
    return all_months.select(
        *account_keys,
        "month_start",
        zero_if_inactive("n").alias("transaction_count"),
        opening_balance.alias("opening_balance"),
        F.col("closing").alias("closing_balance"),
        avg_balance.cast(TOTAL_TYPE).alias("avg_daily_balance"),
    )


def quick_reversals(live: DataFrame, within_days: int = 7) -> DataFrame:
    """Find movements that reverse a recent one in the same position, with the nearest original.

    Within a day, inflows are ordered before outflows. Movements are deduplicated to one per day
    and direction before matching, so repeated identical movements cannot cause fan-out.
    """
    match_keys = ["amount", "id_cliente", "product", "fund"]
    daily_keys = [*match_keys, "movement_date", "type"]
    is_outflow = F.col("type") == OUTFLOW
    movements = live.select("version_id", *daily_keys).where(
        F.col("type").isin(INFLOW, OUTFLOW)
        & F.col("movement_date").isNotNull()
        & (F.col("amount") != 0)
    )
    window = Window.partitionBy(*match_keys).orderBy("movement_date", is_outflow)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def get_latest(condition: Column) -> Column:
        candidate = F.when(condition, F.struct("movement_date", "first_id"))
        return F.last(candidate, ignorenulls=True).over(running_window)

    nearest_opposite = F.when(is_outflow, get_latest(~is_outflow)).otherwise(
        get_latest(is_outflow)
    )
    daily_reversals = (
        movements.groupBy(*daily_keys)
        .agg(F.min("version_id").alias("first_id"))
        .withColumn("original", nearest_opposite)
        .select(
            *daily_keys,
            F.col("original.first_id").alias("original_version_id"),
            F.datediff("movement_date", "original.movement_date").alias("days_between"),
        )
        .where(F.col("days_between") <= within_days)
    )
    return lookup_join(movements, daily_reversals, daily_keys, "inner").select(
        "version_id",
        "original_version_id",
        "id_cliente",
        "movement_date",
        "type",
        "amount",
        "days_between",
    )


def amount_outliers(live: DataFrame, factor: int = 100) -> DataFrame:
    """Find absolute amounts at least `factor` times above or below their product/type median."""
    keys = ["product", "type"]
    abs_amount = F.abs("amount")
    median = F.col("typical_amount")
    movements = live.select("version_id", "id_cliente", *keys, "amount").where(
        abs_amount > 0
    )
    counts = materialize(
        movements.groupBy(*keys, to_cents(abs_amount).alias("cents")).count()
    )
    median_cents = lower_median(
        counts, keys, F.col("cents"), _AMOUNT_BITS, F.col("count")
    )
    median_amounts = median_cents.select(
        *keys, from_cents(F.col("median")).alias("typical_amount")
    )
    direction = F.when(abs_amount >= median * factor, "high").when(
        abs_amount * factor <= median, "low"
    )
    return (
        lookup_join(movements, broadcast_if_small(median_amounts), keys, "inner")
        .withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
    )
