"""Staging: parse the raw strings, derive transaction ids and deduplicate within each load.

The feed has no transaction id. `transaction_id` is therefore a hash of the business key columns,
and `row_hash` a hash of the columns that a later cut may correct. Both are computed after
cleaning, so formatting differences change neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions import cleaning
from cutbook.functions.hashing import (
    hash_to_binary,
    row_hash,
    transaction_id,
    hash_to_hex,
)
from cutbook.operators.rows import deduplicate
from cutbook.schemas import INFLOW, OUTFLOW

# Accepted source values for each transaction type.
TYPE_SPELLINGS = {INFLOW: ("entrada", "in"), OUTFLOW: ("salida", "out")}


def cleaned_values() -> dict[str, Column]:
    """Return the expressions that derive the eight business columns from a raw row."""
    return {
        "id_cliente": cleaning.blank_to_null(F.col("id_cliente")),
        "movement_date": cleaning.parse_date(F.col("date")),
        "product": cleaning.blank_to_null(F.col("product")),
        "amount": cleaning.parse_amount(F.col("amount")),
        "description": cleaning.blank_to_null(F.col("description")),
        "fund": cleaning.normalize_label(F.col("fund")),
        "type": cleaning.map_synonyms(F.col("type"), TYPE_SPELLINGS),
        "commercial_name": cleaning.normalize_name(F.col("commercial_name")),
    }


def has_client() -> Column:
    """Check that a raw row has a client id to track it by. Only this validation drops rows."""
    return ~cleaning.is_blank(F.col("id_cliente"))


def clean(raw: DataFrame) -> DataFrame:
    """Parse and normalize the business columns without dropping any rows."""
    return raw.withColumns(cleaned_values()).drop("date")


def identify(raw: DataFrame) -> DataFrame:
    """Clean the rows that have a client id and add both hashes, keeping duplicates."""
    hashes = {"transaction_id": transaction_id(), "row_hash": row_hash()}
    return clean(raw.where(has_client())).withColumns(hashes)


def keep_last(hashed_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on `transaction_id` and `extra_keys`, keeping the last row in file order."""
    return deduplicate(
        hashed_df, ["transaction_id", *extra_keys], [F.desc("_row_index")]
    )


def deduplicate_per_load(hashed_df: DataFrame) -> DataFrame:
    """Apply `keep_last` to full rows within each load.

    The hashes would make up half of the shuffled data, so the id is shuffled as binary and
    `row_hash` is recomputed afterwards.
    """
    compact_df = hashed_df.drop("row_hash").withColumn(
        "transaction_id", hash_to_binary("transaction_id")
    )
    hashes = {"transaction_id": hash_to_hex("transaction_id"), "row_hash": row_hash()}
    return keep_last(compact_df, "_batch_id").withColumns(hashes)


def stage(raw: DataFrame) -> DataFrame:
    """Return one cleaned, hashed row per transaction and load."""
    return deduplicate_per_load(identify(raw))


def stage_load(raw: DataFrame, batch_id: str | None) -> DataFrame:
    """Return the staged rows of one load, or no rows if `batch_id` is None.

    The result is partitioned by `transaction_id`, so a join on that key needs no further shuffle.
    """
    return keep_last(identify(raw.where(F.col("_batch_id") == F.lit(batch_id))))
