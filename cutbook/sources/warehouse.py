"""Warehouse storage layers under a single root directory."""

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cutbook.functions.instants import is_open
from cutbook.listings import collect_listing, create_listing_df
from cutbook.operators.skew import (
    hot_keys,
    sample_keys,
    estimate_max_group_size,
    get_shuffle_partition_count,
)
from cutbook.schemas import (
    HISTORY_SCHEMA,
    LEDGER_SCHEMA,
    RAW_SCHEMA,
    CHECK_CANDIDATE_SCHEMA,
    LABELLED_HISTORY_SCHEMA,
    VALIDITY_COLUMNS,
)
from cutbook.scratch import materialize
from cutbook.sources.buckets import BucketSpec
from cutbook.sources.files import Location
from cutbook.sources.stored import StoredTable

_OPEN, _CLOSED = "open", "closed"
_KEY = "transaction_id"
# Bucketing and skew metadata, which only merges keep up to date.
_DISTRIBUTION_METADATA_KEYS = ("buckets", "crowded", "most_versions")
_MONTHLY_SCHEMA = f"{RAW_SCHEMA}, _load_month string"
# Maximum number of times a copy scans its source.
_MAX_MONTH_PASSES = 4
# Number of consecutive rows of a load that share a shuffle key.
_ROWS_PER_CHUNK = 1 << 16

# A (load month, batch ID) pair identifying one load's rows within one month.
MonthlyLoad = tuple[str, str]


def collect_monthly_loads(raw_df: DataFrame) -> set[MonthlyLoad]:
    """Collect the distinct (load month, batch ID) pairs from raw rows."""
    loads = collect_listing(raw_df.select("_load_month", "_batch_id").distinct())
    return {(load["_load_month"], load["_batch_id"]) for load in loads}


def is_in_loads(loads: Collection[MonthlyLoad]) -> Column:
    """Return a predicate that matches rows from the given loads."""
    return F.concat_ws("/", "_load_month", "_batch_id").isin(
        ["/".join(load) for load in loads]
    )


class CopiedLoads:
    """Copied raw rows, partitioned by load month. A copy is only visible once fully committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path, _MONTHLY_SCHEMA)

    def loads(self) -> set[MonthlyLoad]:
        """Return the stored loads."""
        return set(map(tuple, self.stored.notes().get("loads", [])))

    def months(self) -> list[str]:
        """Return the stored load months, oldest first."""
        return sorted({month for month, _ in self.loads()})

    def read(self) -> DataFrame:
        """Read all stored rows."""
        return self.stored.read()

    def copy_from(self, raw_df: DataFrame, loads: set[MonthlyLoad]) -> None:
        """Append the rows of the given loads in a single commit.

        A small number of months are copied one at a time to avoid a sort. Otherwise all months are
        written in one pass, after a rebalance that limits how much each task has to sort.
        """
        if not loads:
            return
        metadata = {"loads": sorted(self.loads() | loads)}
        raw_df = raw_df.where(is_in_loads(loads))
        months = sorted({month for month, _ in loads})
        if len(months) <= _MAX_MONTH_PASSES:
            self.stored.append_by_part(raw_df, F.col("_load_month"), months, metadata)
        else:
            self.stored.write(_rebalance(raw_df), F.col("_load_month"), notes=metadata)


class RawLayer:
    """Unmodified source rows in a plain Parquet table partitioned by load month and batch ID.

    Loads migrated from a legacy system are stored separately in `imported`. The commit that
    archives a load also hides it from this layer, so it is always in exactly one of the two.
    """

    def __init__(self, location: Location, imported: CopiedLoads, archive: CopiedLoads):
        self.location = location
        self.imported = imported
        self._archive = archive

    def append_load(self, df: DataFrame, batch_id: str, loaded_at: datetime) -> None:
        """Append one load by writing directly to its partition directory."""
        df.drop("_batch_id").write.parquet(
            self._folder(_format_load_month(loaded_at), batch_id).path
        )

    def read(self) -> DataFrame:
        """Read all unarchived rows, including those from unfinished loads."""
        raw_df = self._read(self.location)
        archived_loads = self._archive.loads()
        if months := {month for month, _ in self.imported.loads() - archived_loads}:
            raw_df = raw_df.unionByName(self.imported.stored.read(months))
        return raw_df.where(~is_in_loads(archived_loads))

    def read_load(self, batch_id: str, loaded_at: datetime) -> DataFrame:
        """Read a newly appended load without listing the files of other loads."""
        return self._read(self._folder(_format_load_month(loaded_at), batch_id))

    def months(self) -> list[str]:
        """Return the non-empty load months, oldest first."""
        return sorted({month for month, _ in collect_monthly_loads(self.read())})

    def archived_folders(self) -> list[Location]:
        """List directories that are no longer read because their rows have been archived."""
        archived_loads = self._archive.loads()
        active_months = {month for month, _ in self.imported.loads() - archived_loads}
        directories = [self._folder(*load) for load in sorted(archived_loads)]
        directories += self.imported.stored.folders(
            set(self.imported.months()) - active_months
        )
        return [directory for directory in directories if directory.exists()]

    def _folder(self, month: str, batch_id: str) -> Location:
        return self.location / f"_load_month={month}" / f"_batch_id={batch_id}"

    def _read(self, directory: Location) -> DataFrame:
        reader = self.location.spark.read.schema(_MONTHLY_SCHEMA)
        return reader.option("basePath", self.location.path).parquet(directory.literal)


class Ledger:
    """One row per completed load. The table is small, so it is cached and stored as one file."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = StoredTable(spark, path, LEDGER_SCHEMA)
        self._entries: list[dict] | None = None

    def entries(self) -> list[dict]:
        """Return the ledger entries as dicts."""
        if self._entries is None:
            self._entries = collect_listing(self.stored.read())
        return self._entries

    def read(self) -> DataFrame:
        """Return the ledger entries as a DataFrame."""
        return self._table_of(self.entries())

    def replace(self, entries: list[dict]) -> None:
        """Overwrite the ledger with the given entries."""
        self.stored.replace(self._table_of(entries).coalesce(1))
        self._entries = entries

    def adopt(self, path: str) -> None:
        """Initialize from an existing ledger without copying it."""
        self.stored.adopt(path)
        self._entries = None

    def _table_of(self, entries: list[dict]) -> DataFrame:
        return create_listing_df(
            self.stored.spark, [[*e.values()] for e in entries], LEDGER_SCHEMA
        )


class VersionTable:
    """An SCD Type 2 table with separate partitions for open and closed versions.

    Closed versions are immutable, so an update only reads and rewrites open versions and its cost
    does not grow with the history. A merge writes one bucket per shuffle partition, so the next
    merge with the same setting only shuffles the incoming snapshot.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = HISTORY_SCHEMA):
        self.stored = StoredTable(spark, path, schema)
        self._schema = schema

    def open_versions(self) -> DataFrame:
        """Read the open (current) versions."""
        return self.stored.read([_OPEN]).where(is_open())

    def open_buckets(self) -> DataFrame:
        """Read open versions for a join on transaction ID.

        Uses a bucketed scan if the bucket count matches the session's shuffle partition count.
        """
        open_df = self.open_versions()
        if self.stored.notes().get("buckets") != get_shuffle_partition_count(open_df):
            return open_df
        (directory,) = self.stored.folders([_OPEN])
        return BucketSpec(_KEY, get_shuffle_partition_count(open_df)).read(
            directory, self._schema
        )

    def read(self) -> DataFrame:
        """Read all versions."""
        if self.stored.folders([_OPEN]) == self.stored.folders([_CLOSED]):
            # Right after `adopt`, both partitions point to the same data, so scan it only once.
            return self.stored.read([_OPEN])
        return (
            self.stored.read([_CLOSED])
            .where(~is_open())
            .unionByName(self.open_versions())
        )

    def last_id(self) -> int:
        """Return the highest version ID ever assigned. Only a history from `adopt` needs a scan."""
        if "last_id" in self.stored.notes() or not self.stored.folders():
            return self.stored.notes().get("last_id", 0)
        max_id_row = (
            self.read().select("version_id").orderBy(F.desc("version_id")).first()
        )
        return max_id_row.version_id if max_id_row else 0

    def crowded_transactions(self) -> list[str]:
        """Return hot transaction IDs, which have too many open versions for a single task.

        These only occur in a corrupt history. Merges never add new ones.
        """
        if "crowded" in self.stored.notes():
            return self.stored.notes()["crowded"]
        return _find_hot_transaction_ids(sample_keys(self.open_versions()))

    def most_versions(self) -> int | None:
        """Return the estimated maximum versions per transaction, or None before a `survey`."""
        return self.stored.notes().get("most_versions")

    def survey(self) -> tuple[datetime | None, dict]:
        """Compute the latest `valid_from` and the metadata that merges maintain, in one scan."""
        if not self.stored.folders():
            return None, {"last_id": self.last_id(), "crowded": [], "most_versions": 0}
        observation = Observation()
        versions_df = self.read().select(_KEY, "version_id", *VALIDITY_COLUMNS)
        max_exprs = F.max("valid_from").alias("at"), F.max("version_id").alias(
            "last_id"
        )
        sample_df = materialize(
            sample_keys(versions_df.observe(observation, *max_exprs))
        )
        max_valid_from = observation.get["at"]
        metadata = {
            "last_id": self.stored.notes().get(
                "last_id", observation.get["last_id"] or 0
            ),
            "crowded": _find_hot_transaction_ids(sample_df.where(is_open())),
            "most_versions": estimate_max_group_size(sample_df, [_KEY]),
        }
        return max_valid_from.astimezone(UTC) if max_valid_from else None, metadata

    def adopt(self, path: str) -> None:
        """Initialize from an existing history without copying it."""
        self.stored.adopt(path, [_OPEN, _CLOSED])

    def annotate(self, metadata: dict) -> None:
        """Record progress in a metadata-only commit."""
        self.stored.annotate(self.stored.notes() | metadata)

    def store_merge(
        self,
        versions_df: DataFrame,
        metadata: dict,
        hot_ids: Sequence[str] = (),
        rebuilt: bool = False,
    ) -> None:
        """Replace the open versions with `versions_df`, or all versions if `rebuilt` is set.

        The input must already be partitioned by transaction ID. `metadata` holds the `last_id` from
        which new versions were numbered, and the commit advances it to the highest ID written.
        """
        observation = Observation()
        bucket_spec = BucketSpec(_KEY, get_shuffle_partition_count(versions_df))

        def build_commit_metadata() -> dict:
            last_id = max(metadata["last_id"], observation.get["last_id"])
            return metadata | {
                "last_id": last_id,
                "buckets": bucket_spec.count,
                "crowded": list(hot_ids),
            }

        observed_df = versions_df.observe(
            observation, F.max("version_id").alias("last_id")
        )
        replaced_partitions = [_OPEN, _CLOSED] if rebuilt else [_OPEN]
        self.stored.write(
            observed_df,
            _version_partition(),
            replaced_partitions,
            build_commit_metadata,
            bucket_spec,
        )

    def replace_open(self, versions_df: DataFrame, metadata: dict) -> None:
        """Replace the open versions with `versions_df`, which may include newly closed ones."""
        self._write_unbucketed(versions_df, [_OPEN], metadata)

    def replace_all(self, versions_df: DataFrame, metadata: dict | None = None) -> None:
        """Overwrite the entire history with `versions_df`."""
        self._write_unbucketed(versions_df, [_OPEN, _CLOSED], metadata or {})

    def compact(self) -> None:
        """Compact the small files that each update adds to the closed partition."""
        closed_df = self.stored.read([_CLOSED]).where(~is_open())
        self.stored.write(closed_df.hint("rebalance"), _version_partition(), [_CLOSED])

    def _write_unbucketed(
        self, versions_df: DataFrame, replaced_partitions: list[str], metadata: dict
    ) -> None:
        retained_metadata = {
            k: v
            for k, v in self.stored.notes().items()
            if k not in _DISTRIBUTION_METADATA_KEYS
        }
        self.stored.write(
            versions_df,
            _version_partition(),
            replaced_partitions,
            retained_metadata | metadata,
        )


class Warehouse:
    """The tables maintained by the pipeline jobs.

    raw, archive  unmodified source rows for recent and old load months, respectively
    imported      raw rows migrated from a legacy system
    ledger        one row per completed load; only these loads are considered committed
    history       every version of every transaction
    trail         the history as labelled events with tombstones, if that job is run
    suspects      staged rows that fail a data quality check
    marts         tables for downstream queries, rebuilt on every run

    Create a new instance to see later writes from other processes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.archive = CopiedLoads(spark, f"{self.location.path}/archive")
        imported = CopiedLoads(spark, f"{self.location.path}/imported")
        self.raw = RawLayer(self.location / "raw", imported, self.archive)
        self.ledger = Ledger(spark, f"{self.location.path}/ledger")
        self.history = VersionTable(spark, f"{self.location.path}/history")
        self.trail = VersionTable(
            spark, f"{self.location.path}/trail", LABELLED_HISTORY_SCHEMA
        )
        self.suspects = StoredTable(
            spark, f"{self.location.path}/suspects", CHECK_CANDIDATE_SCHEMA
        )
        self.marts = self.location / "marts"

    def exists(self) -> bool:
        """Return whether a warehouse exists at this location."""
        return self.ledger.stored.location.exists() and self.raw.location.exists()

    def create(self) -> None:
        """Create any missing layer directories, leaving existing ones unchanged."""
        for layer in (
            self.raw,
            self.archive.stored,
            self.ledger.stored,
            self.history.stored,
        ):
            layer.location.make_folder()
        self.marts.make_folder()

    def mart(self, name: str) -> StoredTable:
        """Return the published mart with the given name."""
        return StoredTable(self.spark, (self.marts / name).path)

    def all_rows(self) -> DataFrame:
        """Return the union of the raw layer and the archive."""
        return self.raw.read().unionByName(self.archive.read())

    def loaded_rows(self, with_archive: bool = False) -> DataFrame:
        """Return the raw rows of loads recorded in the ledger."""
        raw_df = self.all_rows() if with_archive else self.raw.read()
        return raw_df.where(
            F.col("_batch_id").isin([e["batch_id"] for e in self.ledger.entries()])
        )


def _find_hot_transaction_ids(open_sample_df: DataFrame) -> list[str]:
    return sorted(key[_KEY] for key in hot_keys(open_sample_df, [_KEY]))


def _format_load_month(loaded_at: datetime) -> str:
    return f"{loaded_at.astimezone(UTC):%Y_%m}"


def _rebalance(raw_df: DataFrame) -> DataFrame:
    """Rebalance raw rows to the session's advisory partition size, regardless of load size."""
    chunked_df = raw_df.withColumn(
        "_stretch", F.floor(F.col("_row_index") / _ROWS_PER_CHUNK)
    )
    return chunked_df.hint("rebalance", "_batch_id", "_stretch").drop("_stretch")


def _version_partition() -> Column:
    return F.when(is_open(), _OPEN).otherwise(_CLOSED)
