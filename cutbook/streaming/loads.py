"""Buffer streamed raw rows until their load is complete.

A row missing from a cut is treated as deleted, so partial loads must never be processed.
Completeness cannot be inferred from the rows, so the caller must supply a completeness policy.
"""

import hashlib
from abc import abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cutbook.listings import MAX_LISTING_ROWS, collect_listing
from cutbook.schemas import RAW_SCHEMA
from cutbook.sources.stored import StoredTable
from cutbook.streaming.runner import StreamingTable

# Takes row counts of pending loads and IDs of processed loads; returns the IDs ready to process.
CompletenessPolicy = Callable[[Mapping[str, int], Collection[str]], list[str]]


class LoadOverrun(Exception):
    """Raised when a load exceeds the row count at which it is considered complete."""


def whole_loads(waiting: Mapping[str, int], done: Collection[str]) -> list[str]:
    """Treat every pending load as complete.

    Use when each load is delivered atomically: as a single file or while the stream is stopped.
    """
    return list(waiting)


def ledger_count_policy(read_ledger: Callable[[], DataFrame]) -> CompletenessPolicy:
    """Build a policy that marks a load complete when it reaches its ledger `row_count`.

    Use when loads span micro-batches. Loads are released in ledger order, starting from the first
    one seen in the stream. A load with no ledger entry is never released.
    """

    def get_complete_loads(
        waiting: Mapping[str, int], done: Collection[str]
    ) -> list[str]:
        entries = collect_listing(read_ledger())
        entries.sort(key=lambda entry: (entry["processed_at"], entry["batch_id"]))
        seen_ids, ready_ids = {*waiting, *done}, []
        for entry in dropwhile(
            lambda entry: entry["batch_id"] not in seen_ids, entries
        ):
            batch_id = entry["batch_id"]
            expected_count = entry["row_count"]
            if batch_id in done:
                continue
            if expected_count is None:
                raise ValueError(f"the ledger has no row count for {entry['filename']}")
            if waiting.get(batch_id, 0) > expected_count:
                raise LoadOverrun(
                    f"{entry['filename']} should have only {expected_count} rows"
                )
            if waiting.get(batch_id, 0) < expected_count:
                break
            ready_ids.append(batch_id)
        return ready_ids

    return get_complete_loads


def observe_load_counts(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation so the next action records row counts for `count_rows_by_load`."""
    # approx_top_k is exact as long as the number of loads does not exceed the items tracked.
    max_loads = F.lit(MAX_LISTING_ROWS)
    load_counts = F.call_function(
        "approx_top_k", F.col("_batch_id"), max_loads, max_loads
    )
    return df.observe(
        observation, load_counts.alias("sizes"), F.count("*").alias("total")
    )


def count_rows_by_load(source: DataFrame | Observation) -> Counter:
    """Count rows per load. Pass an observation from `observe_load_counts` to avoid a scan."""
    if isinstance(source, Observation):
        load_counts = Counter(dict(source.get["sizes"]))
        if load_counts.total() != source.get["total"]:
            raise ValueError(f"the rows belong to over {MAX_LISTING_ROWS} loads")
        return load_counts
    count_rows = collect_listing(source.groupBy("_batch_id").count())
    return Counter({row["_batch_id"]: row["count"] for row in count_rows})


def load_partition_key() -> Column:
    """Return the partition key expression for tables partitioned by load."""
    return F.md5("_batch_id")


def load_partition_values(batch_ids: Collection[str]) -> list[str]:
    """Return the `load_partition_key` value for each batch ID."""
    return [hashlib.md5(batch_id.encode()).hexdigest() for batch_id in batch_ids]


class CutFollower(StreamingTable):
    """A streaming table that processes only complete loads and buffers the rest in an inbox."""

    def __init__(self, spark: SparkSession, path: str, complete: CompletenessPolicy):
        super().__init__(spark, path)
        self.inbox = StoredTable(spark, f"{path}/inbox", RAW_SCHEMA)
        self._complete = complete

    def follow(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Release loads that became complete since the last micro-batch, then start the query."""
        metadata = self.inbox.notes()
        if metadata and self._complete(metadata["waiting"], metadata["done"]):
            self._release(self.inbox.read().limit(0), metadata["batch_no"])
        return super().follow(raw_df, every)

    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process a micro-batch, skipping replays. Rows for a released load raise LoadOverrun."""
        if batch_no > self.inbox.notes().get("batch_no", -1):
            self._release(batch_df, batch_no)

    @abstractmethod
    def apply(self, raw_df: DataFrame) -> None:
        """Process complete loads. Must be idempotent, since a restart can replay them."""

    def _release(self, batch_df: DataFrame, batch_no: int) -> None:
        done = self.inbox.notes().get("done", [])
        incoming_counts = count_rows_by_load(batch_df)
        if late_ids := sorted(incoming_counts.keys() & done):
            raise LoadOverrun(
                f"more rows arrived for {', '.join(late_ids)} after its release"
            )
        waiting = Counter(self.inbox.notes().get("waiting", {})) + incoming_counts
        ready_ids = self._complete(waiting, done)
        is_ready = F.col("_batch_id").isin(ready_ids)
        if ready_ids:
            self.apply(
                self.inbox.read(load_partition_values(ready_ids)).unionByName(
                    batch_df.where(is_ready)
                )
            )
        waiting = {
            batch_id: count
            for batch_id, count in waiting.items()
            if batch_id not in ready_ids
        }
        metadata = {"batch_no": batch_no, "done": done + ready_ids, "waiting": waiting}
        if waiting or self.inbox.folders():
            self.inbox.write(
                batch_df.where(~is_ready),
                load_partition_key(),
                load_partition_values(ready_ids),
                metadata,
            )
        else:
            self.inbox.annotate(metadata)
