"""Forecast the daily net flow of every product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutbook.functions.instants import is_open, utc_date
from cutbook.functions.money import signed_amount, total

DAYS_PER_WEEK = 7
MIN_HISTORY_DAYS = 14


def forecast_net_flow(history: DataFrame, weeks: int = 2) -> DataFrame:
    """Forecast net flow per product using a least-squares trend with an intercept per weekday.

    The forecast starts today, defined as the date of the latest version. The fit has a closed-form
    solution using eight sums per product. Days without movements count as 0 and do not affect the
    sums, so no date spine is needed.
    """
    today = F.lit(history.select(utc_date(F.max("valid_from"))).first()[0]).cast("date")
    # `day` is the offset from today, negative for past dates; weekday 0 is today's weekday.
    day = F.col("day")
    flow = F.col("flow")
    weekday = F.col("weekday")
    weekday_flows = [total(F.when(weekday == i, flow)) for i in range(DAYS_PER_WEEK)]
    sums = (
        history.where(is_open() & (F.col("movement_date") < today))
        .withColumns(
            {"day": F.datediff("movement_date", today), "flow": signed_amount()}
        )
        .withColumn("weekday", F.pmod(day, DAYS_PER_WEEK))
        .groupBy("product")
        .agg(
            (-F.min(day)).alias("history_days"),
            F.sum(day * flow).cast("double").alias("moment"),
            F.array(*weekday_flows).cast("array<double>").alias("flows"),
        )
        .where(F.col("history_days") >= MIN_HISTORY_DAYS)
    )

    # A weekday's offsets are evenly spaced, so their mean and sum of squared deviations have
    # closed forms.
    num_days = F.floor((F.col("history_days") + weekday) / DAYS_PER_WEEK).cast("double")
    mean_day = weekday - DAYS_PER_WEEK * (num_days + 1) / 2
    sum_of_squares = DAYS_PER_WEEK**2 * num_days * (num_days * num_days - 1) / 12
    window = Window.partitionBy("product")
    slope = (F.col("moment") - F.sum(mean_day * flow).over(window)) / F.sum(
        sum_of_squares
    ).over(window)
    return (
        sums.select("*", F.posexplode("flows").alias("weekday", "flow"))
        .withColumn("slope", slope)
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    weekday, F.lit(weeks * DAYS_PER_WEEK - 1), F.lit(DAYS_PER_WEEK)
                )
            ),
        )
        .select(
            "product",
            F.date_add(today, day).alias("forecast_date"),
            (flow / num_days + F.col("slope") * (day - mean_day)).alias("forecast"),
            "history_days",
        )
    )
