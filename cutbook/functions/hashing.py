"""Business key and change detection hashes for cleaned transactions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutbook.schemas import FREE_TEXT_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS

# The hash input format. Stored histories depend on it, so it must never change.
SEPARATOR = "|"
NULL_SENTINEL = "~"


def hash_columns(columns: Sequence[str]) -> Column:
    """Return the hex MD5 digest of the columns, cast to strings and concatenated."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_SENTINEL)) for name in columns
    ]
    return F.md5(F.concat_ws(SEPARATOR, *fields))


def transaction_id() -> Column:
    """Hash the business key of a transaction: client, date, product, fund and type."""
    return hash_columns(KEY_COLUMNS)


def row_hash() -> Column:
    """Hash the columns used for change detection: amount, description and merchant."""
    return hash_columns(VALUE_COLUMNS)


def hash_to_binary(hex_hash: Column | str) -> Column:
    """Convert a hex hash to 16 bytes. Hashes do not compress, so this halves their shuffle size."""
    return F.unhex(hex_hash)


def hash_to_hex(binary_hash: Column | str) -> Column:
    """Convert a binary hash to the lowercase hex string stored in tables."""
    return F.lower(F.hex(binary_hash))


def has_hash_collision_risk(columns: Sequence[str]) -> Column:
    """Flag raw rows whose hash of these columns could be shared by different cleaned values.

    The hash input is not escaped, so in free text the null sentinel is indistinguishable from
    null, and the separator from a field boundary. Strings that are cleaned to null contain only
    whitespace, which sorts before "!".
    """
    text_cols = [F.col(name) for name in columns if name in FREE_TEXT_COLUMNS]
    risk_conditions = [
        text.isNull()
        | (F.trim(text) < "!")
        | text.contains(NULL_SENTINEL)
        | text.contains(SEPARATOR)
        for text in text_cols
    ]
    return reduce(or_, risk_conditions)
