"""Parquet tables with atomic writes.

Spark's overwrite mode deletes before it writes, so a failed job would lose the table. Instead,
each write goes to a new directory and is then committed by a small JSON file that lists the
table's directories. Existing files are never modified or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from cutbook.listings import create_listing_df
from cutbook.sources.buckets import BucketSpec
from cutbook.sources.files import Location

_DEFAULT_PARTITION = "all"
_PARTITION_COLUMN = "part"


class ConcurrentWrite(Exception):
    """Raised when another job has committed to a table since this job read its state."""


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: str | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class StoredTable:
    """A table of named partitions that can be appended to or replaced independently.

    An instance sees the table as of first use, plus its own writes. If another job has committed
    since then, a write raises ConcurrentWrite instead of overwriting that job's changes.

    Progress metadata (`notes`) is committed atomically with the data, so the two stay consistent
    if a job is interrupted. A table with a declared `schema` reads as empty before its first
    write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.location = Location(spark, path)
        self._schema = schema

    def reopened(self) -> "StoredTable":
        """Return a new instance that sees the latest commit, including other jobs' writes."""
        return StoredTable(self.spark, self.location.path, self._schema)

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._head.notes

    def folders(self, partitions: Collection[str] | None = None) -> list[Location]:
        """Return the data directories of the given partitions (all by default)."""
        return [
            (
                self.location / path
                if path.startswith("data/")
                else Location(self.spark, path)
            )
            for name, paths in self._head.parts.items()
            if partitions is None or name in partitions
            for path in paths
        ]

    def unused_folders(self) -> list[Location]:
        """List directories from superseded or failed writes. Only delete them while no job runs."""
        referenced_dirs = set(self.folders())
        data_dir = self.location / "data"
        written_dirs = [
            directory
            for name in data_dir.names()
            for directory in _list_partition_folders(data_dir / name).values()
            or [data_dir / name]
        ]
        return [
            directory for directory in written_dirs if directory not in referenced_dirs
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read committed rows of `partitions` (all by default), isolated from later writes."""
        schema = self._schema or self._head.schema
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.location.path}")
        directories = self.folders(partitions)
        if not directories:
            return create_listing_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[directory.literal for directory in directories]
        )

    def append(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Append rows to an unpartitioned table."""
        self.write(rows, notes=notes)

    def replace(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Overwrite an unpartitioned table."""
        self.write(rows, replacing=[_DEFAULT_PARTITION], notes=notes)

    def write(
        self,
        rows: DataFrame,
        partition_expr: Column | None = None,
        replacing: Collection[str] = (),
        notes: dict | Callable[[], dict] | None = None,
        bucket_spec: BucketSpec | None = None,
    ) -> None:
        """Clear the partitions in `replacing` and append each row to its partition.

        `partition_expr` must evaluate to an alphanumeric partition name. Pass `notes` as a
        callable if the metadata depends on the written data.
        """
        target = self._new_folder()
        if partition_expr is None:
            writer = rows.write
        else:
            writer = rows.withColumn(
                _PARTITION_COLUMN, partition_expr
            ).write.partitionBy(_PARTITION_COLUMN)
        if bucket_spec:
            bucket_spec.write(writer, target)
        else:
            writer.parquet(target.path)
        new_dirs = (
            {_DEFAULT_PARTITION: target}
            if partition_expr is None
            else _list_partition_folders(target)
        )
        partitions = self._parts_with(new_dirs, replacing)
        self._commit(
            rows.schema.toDDL(), partitions, notes() if callable(notes) else notes
        )

    def append_by_part(
        self,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[str],
        notes: dict | None = None,
    ) -> None:
        """Append to the given partitions, using one Spark job per partition and a single commit.

        This streams rows to their files and avoids the per-task sort that `write` performs.
        """
        target = self._new_folder()
        new_dirs = {name: target / f"{_PARTITION_COLUMN}={name}" for name in partitions}
        for name, directory in new_dirs.items():
            rows.where(partition_expr == name).write.parquet(directory.path)
        self._commit(rows.schema.toDDL(), self._parts_with(new_dirs), notes)

    def adopt(
        self, path: str, partitions: Collection[str] = (_DEFAULT_PARTITION,)
    ) -> None:
        """Initialize from existing Parquet data, which is read in place and must remain at `path`.

        Does nothing if the table already has a commit.
        """
        if not self._head.number:
            source = Location(self.spark, path)
            if not source.exists():
                raise FileNotFoundError(f"there is no table at {path}")
            self._commit(
                self._schema, {name: [source.uri()] for name in partitions}, None
            )

    def annotate(self, notes: dict) -> None:
        """Record progress in a metadata-only commit."""
        self._commit(self._head.schema, self._head.parts, notes)

    @cached_property
    def _head(self) -> _Commit:
        """The latest commit. Numbers have no gaps, so exponential search avoids a full listing."""
        number, step = 0, 1
        while step:
            if self._commit_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        return (
            _Commit(**json.loads(self._commit_file(number).read_text()))
            if number
            else _Commit()
        )

    def _new_folder(self) -> Location:
        return (
            self.location / "data" / f"{self._head.number + 1:08d}-{uuid.uuid4().hex}"
        )

    def _parts_with(
        self, new_dirs: Mapping[str, Location], replacing: Collection[str] = ()
    ) -> dict:
        partitions = {
            name: paths
            for name, paths in self._head.parts.items()
            if name not in replacing
        }
        for name, directory in new_dirs.items():
            partitions[name] = [
                *partitions.get(name, []),
                directory.path.removeprefix(f"{self.location.path}/"),
            ]
        return partitions

    def _commit(self, schema: str | None, partitions: dict, notes: dict | None) -> None:
        notes = self._head.notes if notes is None else notes
        commit = _Commit(self._head.number + 1, schema, partitions, notes)
        try:
            self._commit_file(commit.number).create_text(json.dumps(asdict(commit)))
        except FileExistsError as exc:
            raise ConcurrentWrite(
                f"another job has written to {self.location.path}"
            ) from exc
        self._head = commit

    def _commit_file(self, number: int) -> Location:
        return self.location / "commits" / f"{number:08d}.json"


def _list_partition_folders(output_dir: Location) -> dict[str, Location]:
    prefix = f"{_PARTITION_COLUMN}="
    names = [name for name in output_dir.names() if name.startswith(prefix)]
    return {name.removeprefix(prefix): output_dir / name for name in names}
