"""Serialize typed values to strings for the raw layer, in formats that staging can parse."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    TimestampNTZType,
    TimestampType,
)

from cutbook.functions.instants import to_utc_timestamp_ntz

# Matches the sign of negative zero, an all-zero fraction, or trailing fractional zeros.
_REDUNDANT_DIGITS_PATTERN = r"^-(?=0\.0*$)|\.0*$|(\.\d*[1-9])0+$"
# Significant digits per floating-point type: (always preserved, maximum needed to round-trip).
_SIGNIFICANT_DIGITS = {FloatType(): (6, 9), DoubleType(): (15, 17)}


def cast_to_string(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string, preserving nulls."""
    if isinstance(data_type, TimestampType):
        return _format_timestamp(to_utc_timestamp_ntz(value))
    if isinstance(data_type, TimestampNTZType):
        return _format_timestamp(value)
    if isinstance(data_type, FractionalType):
        return _format_number(value, data_type)
    return value.cast("string")


def _format_timestamp(timestamp_ntz: Column) -> Column:
    """Format as YYYY-MM-DD HH:MM:SS.ffffff, restoring the trailing zeros that a cast drops."""
    text = timestamp_ntz.cast("string")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 6), 6, "0"))


def _format_number(number: Column, data_type: DataType) -> Column:
    """Format a number as the shortest decimal string without an exponent.

    A plain cast renders ten million as 1.0E7, which staging would discard as unparseable.
    """
    text = number.cast("string")
    decimal_str = F.when(
        text.contains("E"), _expand_scientific_notation(text)
    ).otherwise(text)
    if data_type in _SIGNIFICANT_DIGITS:
        may_have_excess_digits = F.length(text) > _SIGNIFICANT_DIGITS[data_type][1]
        shortest_str = _expand_scientific_notation(
            _to_shortest_scientific(number, data_type)
        )
        decimal_str = F.when(may_have_excess_digits, shortest_str).otherwise(
            decimal_str
        )
    return F.regexp_replace(decimal_str, _REDUNDANT_DIGITS_PATTERN, "$1")


def _to_shortest_scientific(number: Column, data_type: DataType) -> Column:
    """Return the shortest scientific notation that round-trips to the same value.

    A cast is not enough: Java 17 prints 2e23 as 1.9999999999999998E23.
    """
    min_digits, max_digits = _SIGNIFICANT_DIGITS[data_type]
    candidates = [
        F.format_string(f"%.{digits - 1}E", number)
        for digits in range(min_digits, max_digits + 1)
    ]
    return F.coalesce(
        *[F.when(text.cast(data_type) == number, text) for text in candidates]
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert a string in scientific notation, such as -1.25E7, to plain decimal notation."""
    digits = F.regexp_replace(scientific, r"^-|\.|E.*", "")
    point_position = F.substring_index(scientific, "E", -1).try_cast("int") + 1
    fraction_only = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits)
    with_integer_part = F.concat(
        F.rpad(digits, point_position, "0"),
        F.lit("."),
        F.substr(digits, point_position + 1),
    )
    sign = F.when(scientific.startswith("-"), "-").otherwise("")
    return F.concat(
        sign, F.when(point_position > 0, with_integer_part).otherwise(fraction_only)
    )
