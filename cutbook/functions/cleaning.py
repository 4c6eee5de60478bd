"""Clean and parse source strings into typed values. Unparseable values become null."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutbook.schemas import AMOUNT_TYPE

# Accepted date and amount formats. Use \z because $ also matches before a trailing newline.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
DAY_FIRST_DATE_PATTERN = r"\A\d{2}/\d{2}/(?!0000)\d{4}\z"
PLAIN_AMOUNT_PATTERN = r"\A-?\d+(\.\d+)?\z"

# Any run of ASCII whitespace other than a single space contains one of these.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return text.isNull() | (F.trim(text) == "")


def blank_to_null(text: Column) -> Column:
    """Trim spaces (but no other whitespace) and convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a name, preserving internal whitespace."""
    return F.lower(blank_to_null(text))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a label, collapsing whitespace to single spaces."""
    # Substring checks are cheaper than the regex, and few labels need the replacement.
    has_irregular_whitespace = reduce(or_, map(text.contains, _IRREGULAR_WHITESPACE))
    return normalize_name(
        F.when(has_irregular_whitespace, F.regexp_replace(text, r"\s+", " ")).otherwise(
            text
        )
    )


def map_synonyms(text: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Map a synonym to its canonical label, ignoring case and surrounding spaces."""
    label_map = F.create_map(
        *[
            F.lit(item)
            for label in synonyms
            for synonym in synonyms[label]
            for item in (synonym, label)
        ]
    )
    return F.try_element_at(label_map, F.lower(F.trim(text)))


def parse_date(text: Column) -> Column:
    """Parse a date from a string that starts with YYYY-MM-DD or is exactly DD/MM/YYYY."""
    year = text.substr(7, 4)
    month = text.substr(4, 2)
    day = text.substr(1, 2)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), text.substr(1, 10))
        .when(text.rlike(DAY_FIRST_DATE_PATTERN), F.concat_ws("-", year, month, day))
        .try_cast("date")
    )


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal to two places. A cast alone would also accept 1e3, +5 and padding."""
    return F.when(text.rlike(PLAIN_AMOUNT_PATTERN), text.try_cast(AMOUNT_TYPE))
