"""Read column metadata from Parquet footers.

Spark's schema inference rejects a whole file if one column has an unsupported type or two names
differ only in case. Using the footer lets each column be described and read independently.
"""

import json
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cutbook.sources.files import Location

TEXT = "text"
NUMBER = "number"
DATE = "date"
TIMESTAMP = "timestamp"
OTHER = "other"


class StoredColumn(NamedTuple):
    """A column's type category and Spark read type. Reads yield the raw encoding unless `faithful`."""

    kind: str
    read_as: DataType
    faithful: bool = True


_PHYSICAL_TYPES = {
    "BOOLEAN": StoredColumn(OTHER, BooleanType()),
    "INT32": StoredColumn(NUMBER, IntegerType()),
    "INT64": StoredColumn(NUMBER, LongType()),
    "INT96": StoredColumn(TIMESTAMP, TimestampType()),
    "FLOAT": StoredColumn(NUMBER, FloatType()),
    "DOUBLE": StoredColumn(NUMBER, DoubleType()),
    "BYTE_ARRAY": StoredColumn(OTHER, BinaryType()),
    "FIXED_LEN_BYTE_ARRAY": StoredColumn(OTHER, BinaryType()),
}
_UNSIGNED_TYPES = {32: LongType(), 64: DecimalType(20, 0)}
_MAX_PRECISION = 38


class UnreadableFile(Exception):
    """Raised when a file is not Parquet or a required column has an unsupported type."""


def read_footer_columns(location: Location) -> dict[str, StoredColumn]:
    """Return the ordered top-level columns of a Parquet file, or of a directory's first file."""
    files = (
        location.spark.read.schema(StructType()).parquet(location.literal).inputFiles()
    )
    if not files:
        raise UnreadableFile(f"there is no Parquet file in {location.path}")
    first_file = Location(location.spark, unquote(min(files)))
    trailer = first_file.last_bytes(8)
    if not trailer.endswith(b"PAR1"):
        raise UnreadableFile(f"{first_file.path} is not a Parquet file")
    footer = first_file.last_bytes(int.from_bytes(trailer[:4], "little") + len(trailer))
    schema = pq.read_metadata(pa.BufferReader(footer)).schema
    leaves = map(schema.column, range(len(schema)))
    return {
        field.name: _describe_column(field.type, leaves)
        for field in schema.to_arrow_schema()
    }


def read_columns(
    location: Location, columns: Mapping[str, StoredColumn], case_sensitive: bool
) -> DataFrame:
    """Read only `columns`. Set `case_sensitive` if the file has names that differ only in case."""
    spark = (
        _case_sensitive_session(location.spark) if case_sensitive else location.spark
    )
    schema = StructType(
        [StructField(name, column.read_as) for name, column in columns.items()]
    )
    return spark.read.schema(schema).parquet(location.literal)


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a case-sensitive copy of the session. Scans keep their own session's settings."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, "spark.sql.caseSensitive": "true"}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _describe_column(
    arrow_type: pa.DataType, leaves: Iterator[pq.ColumnSchema]
) -> StoredColumn:
    """Describe a column using Arrow for nesting and Parquet leaves, in the same order, for types."""
    arrow_type = getattr(arrow_type, "storage_type", arrow_type)
    if pa.types.is_map(arrow_type):
        key_type, value_type = (
            _describe_column(t, leaves).read_as
            for t in (arrow_type.key_type, arrow_type.item_type)
        )
        return StoredColumn(OTHER, MapType(key_type, value_type))
    if pa.types.is_struct(arrow_type):
        fields = [
            StructField(field.name, _describe_column(field.type, leaves).read_as)
            for field in arrow_type
        ]
        return StoredColumn(OTHER, StructType(fields))
    if arrow_type.num_fields:
        return StoredColumn(
            OTHER, ArrayType(_describe_column(arrow_type.value_type, leaves).read_as)
        )
    return _describe_leaf(next(leaves))


def _describe_leaf(leaf: pq.ColumnSchema) -> StoredColumn:
    physical_column = _PHYSICAL_TYPES[leaf.physical_type]
    match json.loads(leaf.logical_type.to_json()):
        case {"Type": "String" | "Enum" | "JSON"}:
            return StoredColumn(TEXT, StringType())
        case {"Type": "Date"}:
            return StoredColumn(DATE, DateType())
        case {"Type": "Timestamp", "timeUnit": "nanoseconds"}:
            return StoredColumn(TIMESTAMP, physical_column.read_as, faithful=False)
        case {"Type": "Timestamp", "isAdjustedToUTC": is_utc}:
            return StoredColumn(
                TIMESTAMP, TimestampType() if is_utc else TimestampNTZType()
            )
        case {"Type": "Decimal", "precision": precision, "scale": scale} if (
            precision <= _MAX_PRECISION
        ):
            return StoredColumn(NUMBER, DecimalType(precision, scale))
        case {"Type": "Decimal" | "Float16"}:
            return StoredColumn(NUMBER, physical_column.read_as, faithful=False)
        case {"Type": "Int", "isSigned": False, "bitWidth": bit_width}:
            return StoredColumn(
                NUMBER, _UNSIGNED_TYPES.get(bit_width, physical_column.read_as)
            )
        case {"Type": "Int" | "None"}:
            return physical_column
        case _:
            return StoredColumn(
                OTHER,
                physical_column.read_as,
                faithful=leaf.logical_type.type == "UNKNOWN",
            )
