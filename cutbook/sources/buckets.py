"""Read and write bucketed Parquet directories to avoid a shuffle when joining on the bucket key.

Spark only supports bucketing through its catalog, so the directory is temporarily registered as
an external table. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cutbook.sources.files import Location

# Unless this option is disabled, Spark treats a table's location as a glob pattern.
_GLOB_PATHS_OPTION = "__globPaths__"


class BucketSpec(NamedTuple):
    """A layout of `count` buckets, hash-partitioned and sorted by `key`."""

    key: str
    count: int

    def write(self, writer: DataFrameWriter, location: Location) -> None:
        """Write to a new directory. Input already partitioned by key yields one file per bucket."""
        with _temp_table_name(location.spark) as table_name:
            sorted_writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
            sorted_writer.option(_GLOB_PATHS_OPTION, False).saveAsTable(
                table_name, "parquet", path=location.uri()
            )

    def read(self, location: Location, schema: str) -> DataFrame:
        """Read a directory that was written with this bucket spec."""
        with _temp_table_name(location.spark) as table_name:
            location.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS ({_GLOB_PATHS_OPTION} false) "
                f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.count} BUCKETS "
                "LOCATION :path",
                {"path": location.uri()},
            )
            return location.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cutbook_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
