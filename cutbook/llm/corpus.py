"""Read corpus tables and build document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.operators.joins import broadcast_if_small
from cutbook.sources.files import Location

# A table up to this size may be a single Parquet row group, which is read by only one task.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet((Location(spark, corpus_dir) / f"{name}.parquet").literal)


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus documents with enough partitions to use every core."""
    return repartition_if_small(read_table(spark, corpus_dir, "documents"))


def repartition_if_small(docs_df: DataFrame) -> DataFrame:
    """Repartition by `doc_id` if the table is small and has fewer input files than cores."""
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(docs_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_bytes <= _ROW_GROUP_BYTES and 0 < len(docs_df.inputFiles()) < parallelism:
        return docs_df.repartition(parallelism, "doc_id")
    return docs_df


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key() -> Column:
    """Return a non-null, sortable key that identifies documents even with null or duplicate IDs."""
    return build_document_key(F.col("doc_id"), F.xxhash64(text_or_empty()))


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    """Build the `document_key` struct from a document ID and text hash."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def with_key(docs_df: DataFrame) -> DataFrame:
    """Return the document `key` and a `row` struct of input columns, avoiding name collisions."""
    return docs_df.select(document_key().alias("key"), F.struct("*").alias("row"))


def broadcast_keys_if_small(keyed_df: DataFrame) -> DataFrame:
    """Apply `broadcast_if_small` to a table of `key` and flat columns to avoid shuffling text."""
    value_columns = keyed_df.drop("key").columns
    flat_df = broadcast_if_small(
        keyed_df.select("key.doc_id", "key.text_hash", *value_columns)
    )
    return flat_df.select(
        build_document_key(F.col("doc_id"), F.col("text_hash")).alias("key"),
        *value_columns,
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the ID string's CRC-32 modulo `num_folds` equals `fold`; false for null IDs."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), num_folds).eqNullSafe(fold)
