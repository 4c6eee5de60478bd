"""Profile landing files and raw loads before any cleaning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutbook.functions.literals import array_literal
from cutbook.listings import create_listing_df
from cutbook.plans.conforming import union_cuts
from cutbook.plans.cuts import list_ledger_loads
from cutbook.schemas import CUT_COLUMNS
from cutbook.sources.landing import CutFile

ALL_FILES = "all"

_FINDING_SCHEMA = (
    "column_name string, status string, kind string, drifted boolean, place int"
)
_DRIFT_SCHEMA = (
    "filename string, column_name string, status string, kind string, filled_count bigint, "
    "drifted boolean"
)


def profile_files(cuts: Mapping[str, CutFile], ledger_df: DataFrame) -> DataFrame:
    """Return the row count, distinct client count and column names per landing file and overall."""
    spark = ledger_df.sparkSession
    loaded_files = {load.filename for load in list_ledger_loads(ledger_df)}
    columns_by_file = {name: list(_kinds_by_column(cut)) for name, cut in cuts.items()}
    file_rows = [
        (name, ",".join(columns), name not in loaded_files)
        for name, columns in columns_by_file.items()
    ]
    file_rows.append(
        (ALL_FILES, ",".join(sorted(set().union(*columns_by_file.values()))), None)
    )
    counts_df = (
        union_cuts(spark, {name: cut.read() for name, cut in cuts.items()})
        .rollup("_source_file")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct(F.struct("id_cliente")).alias("clients"),
        )
        .withColumn("filename", F.coalesce("_source_file", F.lit(ALL_FILES)))
    )
    return (
        create_listing_df(
            spark, file_rows, "filename string, column_names string, pending boolean"
        )
        .join(counts_df, "filename", "left")
        .select(
            "filename",
            F.zeroifnull("rows").alias("row_count"),
            F.zeroifnull("clients").alias("client_count"),
            "column_names",
            "pending",
        )
    )


def detect_schema_drift(spark: SparkSession, cuts: Mapping[str, CutFile]) -> DataFrame:
    """Compare each landing file's schema with the expected columns and with the previous file."""
    files = list(cuts.values())
    reports = map(_detect_file_drift, cuts, files, files[:1] + files)
    return reduce(
        DataFrame.unionByName, reports, create_listing_df(spark, [], _DRIFT_SCHEMA)
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts and the maximum length per load and business column."""
    value, frequency = F.col("value"), F.col("count")
    return (
        raw.unpivot("_batch_id", list(CUT_COLUMNS), "column_name", "value")
        .groupBy("_batch_id", "column_name", "value")
        .count()
        .groupBy("_batch_id", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.trim(value) == "", frequency).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def summarize_processed_files(ledger_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each load in the ledger with its current row count in the raw layer."""
    raw_counts_df = raw.groupBy(F.col("_batch_id").alias("batch_id")).count()
    return ledger_df.join(raw_counts_df, "batch_id", "left").select(
        "filename", "batch_id", "processed_at", F.zeroifnull("count").alias("row_count")
    )


def reconcile_ledger(ledger_df: DataFrame, raw: DataFrame) -> DataFrame:
    """Report whether each load appears in the ledger, the raw layer or both."""
    raw_loads_df = raw.groupBy(
        F.col("_source_file").alias("filename"), F.col("_batch_id").alias("batch_id")
    ).agg(F.count("*").alias("raw_rows"), F.max("_loaded_at").alias("loaded_at"))
    status = (
        F.when(F.isnull("loaded_at"), "no_raw_rows")
        .when(F.isnull("processed_at"), "not_in_ledger")
        .otherwise("matched")
    )
    return ledger_df.join(raw_loads_df, ["filename", "batch_id"], "full").select(
        "filename",
        "batch_id",
        status.alias("status"),
        F.zeroifnull("raw_rows").alias("raw_rows"),
        "processed_at",
        "loaded_at",
        F.count("*").over(Window.partitionBy("filename")).alias("file_loads"),
    )


def audit_row_counts(
    ledger_df: DataFrame, raw: DataFrame, archived_df: DataFrame
) -> DataFrame:
    """Return the ledger with each load's raw, archived and missing row counts."""
    layers = [
        raw.select("_batch_id", F.lit(True)),
        archived_df.select("_batch_id", F.lit(False)),
    ]
    combined_df = reduce(DataFrame.union, layers).toDF("batch_id", "in_raw")
    conditions = {"raw_rows": F.col("in_raw"), "archived_rows": ~F.col("in_raw")}
    counts_df = combined_df.groupBy("batch_id").agg(
        *[F.count_if(conditions[name]).alias(name) for name in conditions]
    )
    return (
        ledger_df.join(counts_df, "batch_id", "left")
        .select(
            *ledger_df.columns, *[F.zeroifnull(name).alias(name) for name in conditions]
        )
        .withColumn(
            "missing_rows",
            F.col("row_count") - F.col("raw_rows") - F.col("archived_rows"),
        )
    )


def _kinds_by_column(cut: CutFile) -> dict[str, str]:
    return {
        name: column.kind
        for name, column in cut.columns.items()
        if name != "_row_index"
    }


def _column_status(column: str, file_columns: dict[str, str]) -> str:
    if column not in file_columns:
        return "missing"
    return "present" if column in CUT_COLUMNS else "extra"


def _detect_file_drift(filename: str, cut: CutFile, previous: CutFile) -> DataFrame:
    kinds = _kinds_by_column(cut)
    previous_kinds = _kinds_by_column(previous)
    column_indexes = {name: index for index, name in enumerate(cut.columns)}
    findings = [
        {
            "column_name": name,
            "status": _column_status(name, kinds),
            "kind": kinds.get(name),
            "drifted": kinds.get(name) != previous_kinds.get(name),
            "place": column_indexes.get(name),
        }
        for name in dict.fromkeys([*CUT_COLUMNS, *kinds])
    ]
    return (
        cut.filled_counts()
        .select(
            "counts",
            F.inline(array_literal(findings, StructType.fromDDL(_FINDING_SCHEMA))),
        )
        .withColumn("filled_count", F.zeroifnull(F.get("counts", "place")))
        .withColumn("filename", F.lit(filename))
        .drop("counts", "place")
    )
