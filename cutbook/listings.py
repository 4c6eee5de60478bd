"""Convert small metadata listings between Spark DataFrames and Python objects.

A listing has one row per load, file or check, never one per movement.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Allows over 200 years of daily loads while using only a few megabytes.
MAX_LISTING_ROWS = 100_000


def collect_listing(listing_df: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts with timezone-aware timestamps.

    Raises ValueError if the row count exceeds MAX_LISTING_ROWS, to avoid collecting a large table.
    """
    rows = listing_df.take(MAX_LISTING_ROWS + 1)
    _check_size(len(rows))
    return [
        {name: _to_timezone_aware(value) for name, value in row.asDict().items()}
        for row in rows
    ]


def create_listing_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, checking it is small enough to broadcast."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    _check_size(len(records))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _to_timezone_aware(value: Any) -> Any:
    """Convert datetimes to UTC and return other values unchanged.

    Spark returns timestamps as naive datetimes in the system's local timezone.
    """
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _check_size(rows: int) -> None:
    if rows > MAX_LISTING_ROWS:
        raise ValueError(
            f"a listing of loads or files has over {MAX_LISTING_ROWS} rows"
        )
