"""Helpers for building small test DataFrames and comparing results."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.listings import create_listing_df
from cutbook.sources.files import Location

TABLES = (
    "raw_transactions",
    "processed_files",
    "snapshot_transactions",
    "api_requests",
    "cut_20250304",
    "cut_20250306",
    "cut_20250307",
    "cut_20250308",
)


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples."""
    return create_listing_df(spark, rows, schema)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in collect_tuples(input_df.select(function(F.col("value"))))
    ]


def run_sql(export_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the exported tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{export_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row.values()) for row in collect_dicts(data)]


def collect_multiset(data: DataFrame | pa.Table) -> Counter:
    """Collect rows as a multiset, ignoring order and counting duplicates."""
    return Counter(collect_tuples(data))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = collect_multiset(actual)
    expected_rows = collect_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:3], missing[:3]) == ([], [])


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which adaptive query execution may change at runtime."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return get_physical_plan(df)


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list populated on exit with the final physical plans of the block's queries."""
    plans: list[str] = []
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList(
            max(0, status_store.executionsCount() - 100), 100
        )
        return [latest.apply(index) for index in range(latest.size())]

    previous_ids = {execution.executionId() for execution in get_recent_executions()}
    with settings(spark, {"spark.sql.ui.explainMode": "simple"}):
        yield plans
    new_executions = [
        execution
        for execution in get_recent_executions()
        if execution.executionId() not in previous_ids
    ]
    plans += [
        execution.physicalPlanDescription().split("== Initial Plan ==")[0]
        for execution in new_executions
    ]


def find_unmeasured_broadcasts(plans: Iterable[str]) -> list[str]:
    """Return each broadcast's first scan, excluding checkpoints, which size-checked tables use."""
    pattern = re.compile(r"BroadcastExchange.*?(\w*Scan \w*)", re.DOTALL)
    return [
        scan
        for plan in plans
        for scan in pattern.findall(plan)
        if scan != "Scan ExistingRDD"
    ]


def count_started_jobs(spark: SparkSession) -> int:
    """Return the number of jobs the session has started so far."""
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    row_counts = Counter(
        collect_tuples(df.select(F.spark_partition_id(), F.hash(*df.columns) * 0))
    )
    return max(row_counts.values()) / row_counts.total()


@contextmanager
def failing_commits(should_fail: Callable[[str], bool]):
    """Raise Stopped instead of committing to matching paths, after the data has been written."""
    original_create_text = Location.create_text

    def create_or_fail(location: Location, text: str) -> None:
        if should_fail(location.path):
            raise Stopped(location.path)
        original_create_text(location, text)

    with mock.patch.object(Location, "create_text", create_or_fail):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
