"""Exact monetary arithmetic on the `type` and `amount` columns of cleaned transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutbook.schemas import AMOUNT_TYPE, INFLOW, OUTFLOW, TOTAL_TYPE


def amount_if(transaction_type: str) -> Column:
    """Return the amount (possibly null) if the transaction has the given type, otherwise 0."""
    return F.when(F.col("type") == transaction_type, F.col("amount")).otherwise(0)


def signed_amount_or_null() -> Column:
    """Return inflows unchanged and outflows negated, preserving nulls. Untyped rows yield 0."""
    return F.when(F.col("type") == OUTFLOW, -F.col("amount")).otherwise(
        amount_if(INFLOW)
    )


def signed_amount() -> Column:
    """Return the transaction's signed contribution to a balance, treating null as 0."""
    return F.coalesce(signed_amount_or_null(), F.lit(0)).cast(AMOUNT_TYPE)


def total(amount: Column) -> Column:
    """Sum the amounts in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)


def exact_average(amount: Column) -> Column:
    """Return the group mean rounded to cents (half away from zero), or null if it has no amounts.

    Rounding `avg` would cause double rounding, since it is already limited to six decimal places.
    Integer division is exact for any number of rows.
    """
    amount_count = F.count(amount)
    amount_sum = F.sum(amount)
    cents = F.call_function(
        "div", F.abs(amount_sum) * 200 + amount_count, amount_count * 2
    )
    return F.when(
        amount_count > 0, from_cents(F.when(amount_sum < 0, -cents).otherwise(cents))
    )
