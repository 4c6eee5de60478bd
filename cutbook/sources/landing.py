"""Read cuts (full snapshots) from the landing directory. Each file has its own schema."""

from collections.abc import Callable
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.functions.instants import from_nanoseconds
from cutbook.listings import collect_listing
from cutbook.schemas import CUT_COLUMNS
from cutbook.scratch import materialize
from cutbook.sources.files import Location
from cutbook.sources.footers import (
    TIMESTAMP,
    UnreadableFile,
    read_columns,
    read_footer_columns,
)


class CutFile:
    """A snapshot file and the `columns` declared in its Parquet footer."""

    def __init__(self, location: Location):
        self.location = location
        self.columns = read_footer_columns(location)
        self._names_clash = len({name.lower() for name in self.columns}) < len(
            self.columns
        )

    def read(self) -> DataFrame:
        """Read the raw layer's columns in their source types. Other columns cannot fail the read."""
        raw_columns = {
            name: c
            for name, c in self.columns.items()
            if name in ("_row_index", *CUT_COLUMNS)
        }
        df = read_columns(self.location, raw_columns, self._names_clash)
        for name, column in raw_columns.items():
            if column.faithful:
                continue
            if column.kind != TIMESTAMP:
                raise UnreadableFile(
                    f"{name} in {self.location.path} has a type that Spark lacks"
                )
            df = df.withColumn(name, from_nanoseconds(df[name]))
        return df

    def filled_counts(self) -> DataFrame:
        """Return one row whose `counts` array holds each column's non-null count, in order."""
        df = read_columns(self.location, self.columns, self._names_clash)
        # Source column names may contain dots or backticks, so alias them by position.
        aliases = [f"column_{index}" for index in range(len(df.columns))]
        counts_df = df.toDF(*aliases).agg(
            F.array(*map(F.count, aliases)).alias("counts")
        )
        # Only the case-sensitive session can plan a scan of names that differ only in case.
        return materialize(counts_df) if self._names_clash else counts_df


class Landing:
    """A landing directory of snapshots, each a top-level Parquet file or directory of files.

    Snapshots are ordered by name, or by `sort_key`, which names like day_2 and day_10 require.
    Delivery must be atomic: write under a name starting with `_` or `.`, which is ignored, and
    then rename it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pattern: str = "*.parquet",
        sort_key: Callable[[str], Any] | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.pattern = pattern
        self._sort_key = sort_key

    def names(self) -> list[str]:
        """Return the snapshot filenames in processing order."""
        visible_names = [
            name for name in self.location.names() if not name.startswith(("_", "."))
        ]
        snapshot_names = [
            name for name in visible_names if fnmatchcase(name, self.pattern)
        ]
        return sorted(snapshot_names, key=self._sort_key)

    def pending(self, ledger_df: DataFrame) -> list[str]:
        """Return filenames not yet in the ledger. Changes to already loaded files are ignored."""
        loaded_names = {
            load["filename"] for load in collect_listing(ledger_df.select("filename"))
        }
        return [name for name in self.names() if name not in loaded_names]

    def files(self) -> dict[str, CutFile]:
        """Return all snapshot files keyed by name, in processing order."""
        return {name: CutFile(self.location / name) for name in self.names()}

    def read(self, name: str) -> DataFrame:
        """Read one snapshot; see `CutFile.read`."""
        return CutFile(self.location / name).read()

    def read_each(self) -> dict[str, DataFrame]:
        """Return one DataFrame per snapshot, keyed by name, in processing order."""
        return {name: file.read() for name, file in self.files().items()}
