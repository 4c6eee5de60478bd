"""Conform cut files with varying columns and types to the raw table schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cutbook.functions.text import cast_to_string
from cutbook.listings import create_listing_df
from cutbook.operators.ranges import with_bucket_index
from cutbook.schemas import CUT_COLUMNS, RAW_SCHEMA

# Row index range reserved for each part file when a cut is delivered as a directory.
_ROW_INDEX_STRIDE = 1 << 40


def conform_to_raw_schema(cut: DataFrame) -> DataFrame:
    """Conform a cut file to the raw schema: `_row_index` plus the business columns as strings.

    Column names must match exactly; missing columns become null and extra columns are dropped.
    `_row_index` is the deduplication tiebreaker. Unless the cut provides it, it follows file order.
    """
    column_types = {field.name: field.dataType for field in cut.schema}
    null_string = F.lit(None).cast("string")
    string_cols = [
        (
            cast_to_string(cut[name], column_types[name])
            if name in column_types
            else null_string
        ).alias(name)
        for name in CUT_COLUMNS
    ]
    if "_row_index" in column_types:
        return cut.select(cut["_row_index"].cast("bigint"), *string_cols)

    part_files = sorted(path.rsplit("/", 1)[-1] for path in cut.inputFiles())
    metadata = cut.metadataColumn("_metadata")
    df = cut.select(
        *[metadata[name].alias(name) for name in ("file_name", "row_index")],
        *string_cols
    )
    indexed = with_bucket_index(
        df, "part_no", F.col("file_name"), part_files[1:], StringType()
    )
    row_index = F.col("part_no") * _ROW_INDEX_STRIDE + F.col("row_index")
    return indexed.select(row_index.alias("_row_index"), *CUT_COLUMNS)


def union_cuts(spark: SparkSession, files: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union the cut files, recording each filename in `_source_file`."""
    if not files:
        return create_listing_df(spark, [], RAW_SCHEMA).drop("_batch_id", "_loaded_at")
    conformed = [
        conform_to_raw_schema(cut).withColumn("_source_file", F.lit(name))
        for name, cut in files.items()
    ]
    return reduce(DataFrame.unionByName, conformed)
