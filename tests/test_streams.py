"""Test that streaming results match batch results regardless of input splits, restarts and replays."""

import os
import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cutbook.jobs.loading import night_after
from cutbook.plans.cuts import list_cuts, filter_by_loads
from cutbook.plans.flows import net_flow
from cutbook.plans.history import build_history
from cutbook.plans.quality import daily_faults
from cutbook.plans.staging import stage
from cutbook.schemas import CUT_COLUMNS, LEDGER_SCHEMA
from cutbook.sources import tables
from cutbook.sources.landing import Landing
from cutbook.sources.warehouse import Warehouse
from cutbook.streaming.cuts import ChangeFeed, NetFlowDashboard
from cutbook.streaming.landing import watch_landing
from cutbook.streaming.loads import (
    LoadOverrun,
    ledger_count_policy,
    load_partition_values,
    whole_loads,
)
from cutbook.streaming.rows import FaultMonitor, StagedTable
from cutbook.streaming.runner import raw_stream
from tests.scenario import (
    CUTS,
    EVENT_COUNTS,
    FILES,
    FIRST,
    SECOND,
    THIRD,
    write_cut_file,
    make_raw_df,
)
from tests.support import (
    collect_multiset,
    failing_commits,
    get_final_plan,
    table,
    collect_tuples,
)

WholeLoadFeed = partial(ChangeFeed, complete=whole_loads)
WholeLoadDashboard = partial(NetFlowDashboard, complete=whole_loads)


class FileStreamHarness:
    """Test harness that streams raw rows from a source directory into a target table."""

    def __init__(self, spark, folder: Path, kind):
        self.spark = spark
        self.source = folder / "source"
        self.kind = kind
        self.source.mkdir()

    @property
    def table(self):
        """Reopen the target table on every access so that only persisted state carries over."""
        return self.kind(self.spark, str(self.source.parent / "target"))

    def send(self, df) -> None:
        temp_file = self.source / "_draft"
        pq.write_table(df.toArrow(), temp_file)
        temp_file.rename(self.source / f"{uuid.uuid4().hex}.parquet")

    def work_off(self, files_per_batch: int | None = None) -> None:
        stream_df = raw_stream(self.spark, str(self.source), files_per_batch)
        self.table.follow(stream_df).awaitTermination()

    def stop_before_commit(self, of: str = "/table/") -> None:
        with failing_commits(lambda path: of in path):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                self.work_off()


@pytest.mark.parametrize(
    ("kind", "in_batch"), [(StagedTable, stage), (FaultMonitor, daily_faults)]
)
def test_out_of_order_rows_match_batch_result(spark, tmp_path, kind, in_batch):
    harness = FileStreamHarness(spark, tmp_path, kind)
    raw_df = make_raw_df(spark)
    # Deduplication keeps the row at index 4, so it arrives before the duplicate it supersedes.
    early_df = raw_df.where("_row_index >= 4")
    harness.send(early_df)
    harness.work_off()
    columns = harness.table.read().columns
    assert collect_multiset(harness.table.read()) == collect_multiset(
        in_batch(early_df).select(columns)
    )

    harness.send(raw_df.where("_row_index < 4"))
    harness.stop_before_commit()
    harness.work_off()
    assert collect_multiset(harness.table.read()) == collect_multiset(
        in_batch(raw_df).select(columns)
    )


@pytest.mark.parametrize("kind", [StagedTable, WholeLoadFeed, WholeLoadDashboard])
def test_batch_replay_is_idempotent(spark, tmp_path, kind):
    sink = kind(spark, str(tmp_path))
    sink.take_in(make_raw_df(spark), 0)
    first_result = collect_multiset(sink.read())
    sink.take_in(make_raw_df(spark), 0)
    assert first_result and collect_multiset(sink.read()) == first_result


@pytest.mark.parametrize("kind", [ChangeFeed, NetFlowDashboard])
def test_split_loads_publish_same_result_as_whole_loads(spark, tmp_path, kind):
    completed_cuts = CUTS[:2]

    def make_ledger_df():
        rows = [
            (cut.filename, cut.batch_id, cut.at, len(FILES[cut.filename]))
            for cut in completed_cuts
        ]
        return table(spark, rows, LEDGER_SCHEMA)

    harness = FileStreamHarness(
        spark, tmp_path, partial(kind, complete=ledger_count_policy(make_ledger_df))
    )
    raw_df = make_raw_df(spark)
    # These rows complete the second load, but it cannot be published before the first.
    harness.send(raw_df.where("_row_index < 4"))
    harness.work_off()
    assert harness.table.read().isEmpty()

    harness.send(raw_df.where("_row_index = 4"))
    harness.send(raw_df.where("_row_index > 4"))
    harness.stop_before_commit(of="/inbox/")
    harness.work_off(files_per_batch=1)
    # The last load is recorded in the ledger only after its rows have arrived.
    completed_cuts.append(CUTS[2])
    harness.work_off()
    whole_load_sink = kind(spark, str(tmp_path / "whole"), whole_loads)
    whole_load_sink.take_in(raw_df, 0)
    assert collect_multiset(harness.table.read()) == collect_multiset(
        whole_load_sink.read()
    )
    assert harness.table.inbox.folders() == []


def test_extra_rows_for_published_load_raise_load_overrun(spark, tmp_path):
    sink = WholeLoadDashboard(spark, str(tmp_path))
    raw_df = make_raw_df(spark, CUTS[:1])
    sink.take_in(raw_df.where("_row_index < 3"), 0)
    with pytest.raises(LoadOverrun, match=CUTS[0].batch_id):
        sink.take_in(raw_df.where("_row_index >= 3"), 1)


def test_write_amplification_is_bounded_across_twenty_micro_batches(
    spark, sample, tmp_path
):
    raw_df = tables.raw(spark, sample)
    load_df = filter_by_loads(raw_df, list_cuts(raw_df)[:1])
    staged_table = StagedTable(spark, str(tmp_path))
    for epoch_id in range(20):
        staged_table.take_in(
            load_df.where(f"pmod(hash(_row_index), 20) = {epoch_id}"), epoch_id
        )
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert rows_written <= 3 * load_df.count()
    assert collect_multiset(staged_table.read()) == collect_multiset(
        stage(load_df).select(staged_table.read().columns)
    )


def test_staging_reads_each_micro_batch_once(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, StagedTable)
    raw_df = make_raw_df(spark)
    for batch_df in (raw_df.where("_row_index < 2"), raw_df.where("_row_index >= 2")):
        harness.send(batch_df)
        query = harness.table.follow(raw_stream(spark, str(harness.source)))
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            == batch_df.count()
        )


def test_staging_compacts_small_fragment_after_first_split_load(spark, tmp_path):
    staged_table = StagedTable(spark, str(tmp_path))
    raw_df = make_raw_df(spark, CUTS[:2])
    predicates = ("_row_index = 0", "_row_index > 0")
    batches = [
        filter_by_loads(raw_df, [cut]).where(predicate)
        for cut in CUTS[:2]
        for predicate in predicates
    ]
    for epoch_id, batch_df in enumerate(batches):
        staged_table.take_in(batch_df, epoch_id)
    assert (
        len(staged_table.table.folders(load_partition_values([CUTS[1].batch_id]))) == 1
    )
    assert collect_multiset(staged_table.read()) == collect_multiset(
        stage(raw_df).select(staged_table.read().columns)
    )


def test_staging_handles_empty_invalid_and_duplicate_batches(spark, tmp_path):
    staged_table = StagedTable(spark, str(tmp_path))
    raw_df = make_raw_df(spark)
    null_string = F.lit(None).cast("string")
    null_fields_df = raw_df.withColumns(dict.fromkeys(CUT_COLUMNS[1:], null_string))
    batches = [
        raw_df.limit(0),
        raw_df.withColumn("id_cliente", null_string),
        raw_df,
        null_fields_df,
        raw_df,
        raw_df.limit(0),
    ]
    cumulative_df = raw_df.limit(0)
    for epoch_id, batch_df in enumerate(batches):
        staged_table.take_in(batch_df, epoch_id)
        cumulative_df = cumulative_df.union(batch_df)
        assert collect_multiset(staged_table.read()) == collect_multiset(
            stage(cumulative_df).select(staged_table.read().columns)
        )
    # The duplicate batch doubled every load, so the last batch compacted them all.
    assert "Exchange" not in get_final_plan(staged_table.read())


def test_staging_rejects_null_batch_id_and_too_many_loads(spark, tmp_path, monkeypatch):
    staged_table = StagedTable(spark, str(tmp_path))
    raw_df = make_raw_df(spark)
    with pytest.raises(ValueError, match="_batch_id"):
        staged_table.take_in(raw_df.replace(CUTS[0].batch_id, None, "_batch_id"), 0)
    monkeypatch.setattr("cutbook.streaming.loads.MAX_LISTING_ROWS", len(CUTS) - 1)
    with pytest.raises(ValueError, match="over 2 loads"):
        staged_table.take_in(raw_df, 0)
    assert staged_table.table.reopened().notes() == {}


def test_quality_metrics_are_readable_while_stream_is_active(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, FaultMonitor)
    reader = harness.table
    query = harness.table.follow(
        raw_stream(spark, str(harness.source)), every="100 milliseconds"
    )
    try:
        for expected_days, cut in enumerate(CUTS[:2], start=1):
            harness.send(make_raw_df(spark, [cut]))
            query.processAllAvailable()
            assert query.isActive and reader.read().count() == expected_days
    finally:
        query.stop()


def test_change_feed_is_exactly_once_and_append_only(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, WholeLoadFeed)
    harness.send(make_raw_df(spark, CUTS[:1]))
    harness.work_off()
    published_files = set(harness.table.read().inputFiles())
    harness.send(make_raw_df(spark, CUTS[1:]))
    harness.stop_before_commit(of="/baseline/")
    harness.work_off()

    assert published_files < set(harness.table.read().inputFiles())
    filename_by_batch_id = {cut.batch_id: cut.filename for cut in CUTS}
    counts = collect_tuples(
        harness.table.read().groupBy("_batch_id", "event_type").count()
    )
    assert (
        sorted((filename_by_batch_id[batch_id], *rest) for batch_id, *rest in counts)
        == EVENT_COUNTS
    )


def test_dashboard_ignores_stale_cut(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, WholeLoadDashboard)
    for incoming_idx, expected_idx in [(0, 0), (2, 2), (1, 2)]:
        harness.send(make_raw_df(spark, [CUTS[incoming_idx]]))
        harness.work_off()
        assert collect_multiset(harness.table.read()) == collect_multiset(
            net_flow(stage(make_raw_df(spark, [CUTS[expected_idx]])))
        )


def test_landing_files_are_merged_exactly_once_in_filename_order(spark, tmp_path):
    folder = tmp_path / "landing zone"
    landing = Landing(spark, str(folder))

    def run_watcher() -> Warehouse:
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        watch_landing(
            landing, warehouse, night_after, files_per_batch=1
        ).awaitTermination()
        return warehouse

    write_cut_file(folder, FIRST)
    write_cut_file(folder, SECOND)
    os.utime(folder / SECOND, (1e9, 1e9))
    with failing_commits(lambda path: path.endswith("history/commits/00000003.json")):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_watcher()
    run_watcher()
    write_cut_file(folder / THIRD, "part-0.parquet", FILES[THIRD])
    warehouse = run_watcher()

    expected_df = build_history(make_raw_df(spark), CUTS)
    history_df = warehouse.history.read()
    generated_columns = ("_batch_id", "version_id")
    assert collect_multiset(history_df.drop(*generated_columns)) == collect_multiset(
        expected_df.drop(*generated_columns)
    )
    assert set(collect_multiset(history_df.select("version_id")).values()) == {1}
    assert warehouse.raw.read().count() == 16
