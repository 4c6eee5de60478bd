"""Streaming jobs that tolerate out-of-order raw rows and loads split across micro-batches."""

from collections import Counter

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from cutbook.plans.quality import daily_faults
from cutbook.plans.staging import identify, deduplicate_per_load
from cutbook.schemas import STAGED_SCHEMA
from cutbook.streaming.loads import (
    observe_load_counts,
    count_rows_by_load,
    load_partition_key,
    load_partition_values,
)
from cutbook.streaming.runner import StreamingTable, start


class StagedTable(StreamingTable):
    """A persisted staging table, partitioned by load, into which incoming rows are upserted."""

    schema = STAGED_SCHEMA

    def read(self) -> DataFrame:
        """Return the staged rows, shuffling only loads appended to since their last compaction."""
        table = self.table.reopened()
        delta_counts = table.notes().get("added", {})
        compacted_df = table.read(
            load_partition_values(
                table.notes().get("settled", {}).keys() - delta_counts
            )
        )
        return compacted_df.unionByName(
            deduplicate_per_load(table.read(load_partition_values(delta_counts)))
        )

    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append the micro-batch and compact each load that has doubled in size.

        As long as loads arrive complete, each micro-batch is scanned once, because rows are counted
        during the write. A load's largest write (the base) is recorded under `settled` and its
        other writes (the deltas) under `added`. It is compacted once the deltas exceed the base.

        This caps write amplification at 3x, however many micro-batches a load spans. Stored rows
        retain their source file position, so the last duplicate wins regardless of arrival order.
        """
        metadata = self.table.notes()
        if batch_no <= metadata.get("batch_no", -1):
            return
        base_counts = Counter(metadata.get("settled", {}))
        delta_counts = Counter(metadata.get("added", {}))
        # An uncompacted load is shuffled on every read, which costs more than counting batch IDs.
        incoming_counts = count_rows_by_load(batch_df) if delta_counts else Counter()
        to_compact = [
            load
            for load in base_counts
            if delta_counts[load] + incoming_counts[load] > base_counts[load]
        ]
        for load in to_compact:
            del base_counts[load], delta_counts[load]
        existing_df = self.table.read(load_partition_values(to_compact))
        observation = Observation()
        deduped_df = deduplicate_per_load(
            existing_df.unionByName(identify(batch_df).select(*existing_df.columns))
        )

        def build_metadata() -> dict:
            written_counts = count_rows_by_load(observation)
            if None in written_counts:
                raise ValueError("rows without a _batch_id belong to no load")
            new_base = base_counts | written_counts
            new_delta = delta_counts + (base_counts & written_counts)
            return {
                "batch_no": batch_no,
                "settled": {**new_base},
                "added": {**new_delta},
            }

        self.table.write(
            observe_load_counts(deduped_df, observation),
            load_partition_key(),
            load_partition_values(to_compact),
            build_metadata,
        )


class FaultMonitor(StreamingTable):
    """Running counts of each kind of invalid value, per load date.

    The state is one row per day, so no watermark is needed and late rows are never dropped.
    """

    schema = (
        "load_date date, row_count bigint, no_client bigint, no_date bigint, no_amount bigint, "
        "no_type bigint, zero_typed bigint"
    )

    def follow(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming aggregation. Spark keeps the counts in its state store."""
        return start(
            daily_faults(raw_df), self.take_in, self.checkpoint, every, "complete"
        )

    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Overwrite the table with the current counts for all days."""
        self.table.replace(batch_df.repartition(1))
