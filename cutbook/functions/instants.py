"""UTC timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_timestamp_ntz(instant: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def from_nanoseconds(epoch_nanos: Column) -> Column:
    """Convert Unix epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    floored_nanos = epoch_nanos - F.pmod(epoch_nanos, 1000)
    return F.timestamp_micros(F.call_function("div", floored_nanos, F.lit(1000)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_timestamp_ntz(instant).cast("date")


def load_month(instant: Column) -> Column:
    """Return the UTC month of a timestamp as YYYY_MM, the raw layer's partition key."""
    return F.replace(
        utc_date(instant).cast("string").substr(1, 7), F.lit("-"), F.lit("_")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from start to end, truncated towards zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )


def is_open() -> Column:
    """Return true for open versions, where `valid_to` is null."""
    return F.col("valid_to").isNull()


def has_valid_interval() -> Column:
    """Return true if the version is open or `valid_to` is later than `valid_from`."""
    return is_open() | (F.col("valid_to") > F.col("valid_from"))


def is_valid_at(instant: datetime) -> Column:
    """Return true if the version's interval [valid_from, valid_to) contains `instant`."""
    return (F.col("valid_from") <= instant) & (
        is_open() | (F.col("valid_to") > instant)
    )
