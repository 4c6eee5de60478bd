"""End-to-end tests for the daily pipeline: output, idempotency and failure recovery."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cutbook.jobs import archiving, checking, history, publishing
from cutbook.jobs.daily import run_daily
from cutbook.jobs.loading import unregister_loads, load_pending, night_after
from cutbook.jobs.maintenance import NotApplicable, discard_load, unused_folders
from cutbook.operators import checks
from cutbook.plans import quality
from cutbook.plans.flows import build_net_flow_report
from cutbook.plans.history import build_history
from cutbook.queries import feed, lookups, runs
from cutbook.sources.footers import UnreadableFile
from cutbook.sources.landing import Landing
from cutbook.sources.stored import ConcurrentWrite
from cutbook.sources.warehouse import Warehouse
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
    Stopped,
    collect_multiset,
    executed_plans,
    failing_commits,
    settings,
    collect_tuples,
)


class PipelineEnv:
    """Test environment with a warehouse and a landing folder containing the given cut files."""

    def __init__(self, spark, folder: Path, *filenames: str):
        self.folder = folder / "landing"
        self.folder.mkdir()
        for filename in filenames:
            write_cut_file(self.folder, filename)
        self.landing = Landing(spark, str(self.folder))

    @property
    def warehouse(self) -> Warehouse:
        """Reopen the warehouse on each access so that only persisted state carries over."""
        return Warehouse(self.landing.spark, str(self.folder.parent / "warehouse"))

    def run(self, max_missing: float | None = None):
        return run_daily(
            self.landing, self.warehouse, night_after, "daily_marts", max_missing
        )

    def mart(self, name: str):
        return self.warehouse.mart(name).read()

    def loaded_files(self) -> dict[str, int]:
        return dict(
            collect_tuples(self.warehouse.ledger.read().select("filename", "row_count"))
        )

    def contents(self) -> list:
        """Collect the rows of every table, excluding the randomly generated batch IDs."""
        warehouse = self.warehouse
        layers = [
            warehouse.loaded_rows(),
            warehouse.ledger.read(),
            warehouse.history.read(),
        ]
        layers += [warehouse.suspects.read(), *map(self.mart, publishing.MARTS)]
        return [collect_multiset(df.drop("_batch_id", "batch_id")) for df in layers]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    env = PipelineEnv(spark, tmp_path_factory.mktemp("finished"), *FILES)
    env.report = env.run()
    return env


def failures(report_df) -> dict[str, int]:
    return dict(
        collect_tuples(report_df.where("failures > 0").select("check_name", "failures"))
    )


def test_files_are_recorded_in_ledger_and_partitioned_by_load_month(finished):
    assert finished.loaded_files() == {FIRST: 6, SECOND: 4, THIRD: 6}
    month_counts_df = finished.warehouse.raw.read().groupBy("_load_month").count()
    assert dict(collect_tuples(month_counts_df)) == {"2024_01": 6, "2024_02": 10}


def test_change_summary_counts_events(finished):
    summary_df = finished.mart(publishing.CHANGE_SUMMARY_MART).drop("_batch_id")
    assert sorted(collect_tuples(summary_df)) == EVENT_COUNTS


def test_reformatted_movement_keeps_one_version_and_reverted_movement_has_three(
    finished,
):
    versions_df = finished.warehouse.history.read().where("commercial_name = 'acme'")
    first, second, third = (cut.at for cut in CUTS)
    assert set(
        collect_tuples(
            versions_df.select("amount", "_source_file", "valid_from", "valid_to")
        )
    ) == {
        (Decimal("100"), FIRST, first, None),
        (Decimal("40"), FIRST, first, second),
        (Decimal("45.5"), SECOND, second, third),
        (Decimal("40"), THIRD, third, None),
    }


def test_product_summary_aggregates_and_ranks_groups(finished):
    assert collect_tuples(
        finished.mart(publishing.PRODUCT_SUMMARY_MART).orderBy("position")
    ) == [
        ("FIC", None, "entrada", 1, None, None, 1),
        ("CDT", "renta fija", "entrada", 2, Decimal("105.01"), Decimal("52.51"), 2),
        ("CDT", "renta fija", "salida", 1, 40, 40, 3),
        ("FIC", "mixto", "entrada", 1, 10, 10, 4),
        ("CDT", "mixto", None, 1, 9, 9, 5),
    ]


def test_net_flow_aggregates_by_date_and_product(finished):
    assert collect_tuples(
        build_net_flow_report(finished.mart(publishing.CURRENT_MART))
    ) == [
        (date(2024, 3, 1), "CDT", 100, 40, 60),
        (date(2024, 3, 2), "FIC", 10, 0, 10),
        (date(2024, 3, 4), "FIC", None, 0, None),
    ]


def test_dirty_data_only_causes_warnings(finished):
    assert finished.report.count() == 8
    assert failures(finished.report) == {
        "amount_not_null": 2,
        "amount_not_zero_when_typed": 1,
    }


def test_rerun_is_idempotent_when_file_is_redelivered(spark, finished):
    contents_before = finished.contents()
    write_cut_file(finished.folder, FIRST, FILES[THIRD])
    assert collect_multiset(finished.run()) == collect_multiset(finished.report)
    assert finished.contents() == contents_before
    assert spark.table(f"daily_marts.{publishing.CURRENT_MART}").count() == 6
    assert spark.table(publishing.STAGING_VIEW).count() == 14


def test_run_recovers_from_failure_before_each_commit(spark, tmp_path, finished):
    env = PipelineEnv(spark, tmp_path, *FILES)
    failed_steps = set()

    def is_first_attempt(path: str) -> bool:
        # Every run commits the marts again, so inject only one failure per mart.
        step = path.split("/commits/")[0] if "/marts/" in path else path
        is_new = step not in failed_steps
        failed_steps.add(step)
        return is_new

    report_df = None
    with failing_commits(is_first_attempt):
        while report_df is None:
            try:
                report_df = env.run()
            except Stopped:
                continue

    assert len(failed_steps) == 12
    assert (env.contents(), collect_multiset(report_df)) == (
        finished.contents(),
        collect_multiset(finished.report),
    )
    reconciliation_df = feed.ledger_reconciliation(spark, env.warehouse.location.path)
    assert collect_multiset(reconciliation_df.select("status")) == {
        ("matched",): 3,
        ("not_in_ledger",): 3,
    }


def test_concurrent_run_fails_instead_of_loading_file_twice(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, FIRST)

    def clock_with_concurrent_load(filename: str):
        load_pending(env.landing, env.warehouse, night_after)
        return night_after(filename)

    with pytest.raises(ConcurrentWrite):
        run_daily(env.landing, env.warehouse, clock_with_concurrent_load)
    assert env.warehouse.loaded_rows().count() == len(FILES[FIRST])


def test_empty_landing_folder_succeeds_with_warning(spark, tmp_path, caplog):
    env = PipelineEnv(spark, tmp_path)
    assert failures(env.run()) == {}
    assert "no new cut files" in caplog.text
    assert not any(env.contents())


def test_files_without_valid_rows_are_recorded_and_delete_nothing(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, FIRST)
    write_cut_file(env.folder, SECOND, [])
    write_cut_file(env.folder, THIRD, FILES[FIRST][-1:])
    env.run()
    assert env.loaded_files() == {FIRST: 6, SECOND: 0, THIRD: 1}
    assert env.mart(publishing.CURRENT_MART).count() == 4


def test_unreadable_file_aborts_run_before_later_files(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, FIRST, THIRD)
    (env.folder / SECOND).write_text("made up for the test, and not Parquet")
    with pytest.raises(UnreadableFile, match=SECOND):
        env.run()
    assert env.loaded_files() == {FIRST: 6}
    assert env.warehouse.history.read().count() == 4


def test_failed_check_fails_run_after_publishing(spark, tmp_path, monkeypatch):
    env = PipelineEnv(spark, tmp_path, FIRST)
    strict_check = checks.forbid("small", F.col("amount") > 50)
    with monkeypatch.context() as patch, pytest.raises(
        checks.ChecksFailed, match="staging.small"
    ):
        patch.setattr(quality, "staging_checks", lambda: [strict_check])
        env.run()
    assert env.mart(publishing.CURRENT_MART).count() == 4
    # The set of checks has changed, so the load is revalidated.
    assert failures(checking.check_warehouse(env.warehouse)) == {
        "amount_not_zero_when_typed": 1
    }


def test_redefining_check_with_same_name_revalidates_existing_loads(
    spark, tmp_path, monkeypatch
):
    env = PipelineEnv(spark, tmp_path, FIRST)
    env.run()
    for threshold, expected in [(50, 1), (5, 3)]:
        amount_check = checks.forbid("large", F.col("amount") > threshold, checks.WARN)
        monkeypatch.setattr(quality, "staging_checks", [amount_check].copy)
        assert failures(checking.check_warehouse(env.warehouse)) == {"large": expected}


@pytest.mark.parametrize(
    ("amount", "errors"),
    [(100, {"current": 2, "history": 2}), (40, {"history": 2})],
    ids=["stays open", "is closed"],
)
def test_duplicate_versions_with_null_client_fail_run(spark, tmp_path, amount, errors):
    # Synthetic corrupt history: a duplicated version with a null client ID.
    version_df = build_history(make_raw_df(spark), CUTS[:1]).where(
        F.col("amount") == amount
    )
    corrupt_df = version_df.union(version_df).withColumn(
        "id_cliente", F.lit(None).cast("string")
    )
    corrupt_df.write.parquet(str(tmp_path / "export"))
    env = PipelineEnv(spark, tmp_path, SECOND)
    env.warehouse.history.adopt(str(tmp_path / "export"))
    with pytest.raises(checks.ChecksFailed) as run_exc_info:
        env.run()
    with pytest.raises(checks.ChecksFailed) as recheck_exc_info:
        checking.check_warehouse(env.warehouse)
    report_df = run_exc_info.value.report
    assert (
        dict(
            collect_tuples(
                report_df.where("status = 'error'").select("layer", "failures")
            )
        )
        == errors
    )
    assert collect_multiset(report_df) == collect_multiset(
        recheck_exc_info.value.report
    )


def test_empty_marts_pass_every_check(spark, tmp_path):
    assert collect_multiset(
        PipelineEnv(spark, tmp_path).run().select("failures", "status")
    ) == {(0, checks.PASS): 8}


def test_unsupported_extra_columns_are_reported_as_drift_without_failing_run(
    spark, tmp_path
):
    env = PipelineEnv(spark, tmp_path, FIRST, SECOND)
    extra_columns = {
        "Amount": pa.array([1, None, 3, 4]),
        "cutoff": pa.array([1, 2, None, None], pa.time64("us")),
        "exported_at": pa.array([1, 2, 3, 4], pa.timestamp("ns")),
    }
    cut_table = pq.read_table(env.folder / SECOND)
    pq.write_table(pa.table(extra_columns | cut_table.to_pydict()), env.folder / SECOND)

    warehouse_path = env.warehouse.location.path
    landing_path = str(env.folder)
    drift_df = feed.schema_drift_report(spark, warehouse_path, landing_path).where(
        "drifted"
    )
    assert sorted(collect_tuples(drift_df)) == [
        (SECOND, "Amount", "extra", "number", 3, True),
        (SECOND, "cutoff", "extra", "other", 2, True),
        (SECOND, "exported_at", "extra", "timestamp", 4, True),
    ]
    env.run()
    summary_df = env.mart(publishing.CHANGE_SUMMARY_MART).drop("_batch_id")
    assert sorted(collect_tuples(summary_df)) == EVENT_COUNTS[:4]
    profile_df = feed.profile_cut_files(spark, warehouse_path, landing_path).select(
        "filename", "row_count"
    )
    assert dict(collect_tuples(profile_df)) == {FIRST: 6, SECOND: 4, "all": 10}


def test_pagination_and_client_lookups_read_from_published_mart(spark, finished):
    warehouse_path = finished.warehouse.location.path
    page_df = lookups.transactions_page(spark, warehouse_path, limit=4)
    client_df = lookups.transactions_by_client(spark, warehouse_path, "C1")
    assert (page_df.count(), client_df.count()) == (4, 3)
    input_files = page_df.inputFiles() + client_df.inputFiles()
    assert input_files and all(
        f"/marts/{publishing.CURRENT_MART}/" in file for file in input_files
    )


def test_count_audit_includes_archive_and_reports_missing_rows(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, *FILES)
    load_pending(env.landing, env.warehouse, night_after)
    archiving.archive_old_months(env.warehouse)
    ledger = env.warehouse.ledger
    *valid_entries, last_entry = ledger.entries()
    ledger.replace([*valid_entries, last_entry | {"row_count": 9}])
    audit_df = runs.ledger_count_audit(spark, env.warehouse.location.path)
    assert sorted(collect_tuples(audit_df.drop("batch_id", "processed_at"))) == [
        (FIRST, 6, 0, 6, 0),
        (SECOND, 4, 4, 0, 0),
        (THIRD, 9, 6, 0, 3),
    ]
    unused_raw_paths = [
        path for path in unused_folders(env.warehouse) if "/raw/" in path.path
    ]
    assert [path.path.split("/")[-2] for path in unused_raw_paths] == [
        "_load_month=2024_01"
    ]


def test_truncated_file_can_be_rolled_back_and_reloaded(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, FIRST)
    write_cut_file(env.folder, SECOND, FILES[SECOND][:3])
    env.run()
    history.roll_back(env.warehouse.history, CUTS[0].at)
    unregister_loads(env.warehouse, CUTS[0].at)
    write_cut_file(env.folder, SECOND)
    assert failures(env.run()) == {
        "amount_not_null": 1,
        "amount_not_zero_when_typed": 1,
    }
    summary_df = env.mart(publishing.CHANGE_SUMMARY_MART).drop("_batch_id")
    assert sorted(collect_tuples(summary_df)) == EVENT_COUNTS[:4]


def test_deletion_guard_rejects_truncated_file_until_replaced(
    spark, tmp_path, finished
):
    env = PipelineEnv(spark, tmp_path, *FILES)
    write_cut_file(env.folder, SECOND, FILES[SECOND][:1])
    for _ in range(2):
        with pytest.raises(history.CutTruncated, match=f"{SECOND} lacks 3 of 4"):
            env.run(max_missing=50)
    assert env.loaded_files() == {FIRST: 6, SECOND: 1}
    assert env.warehouse.history.open_versions().count() == 4

    with pytest.raises(NotApplicable):
        discard_load(env.warehouse, FIRST)
    discard_load(env.warehouse, SECOND)
    write_cut_file(env.folder, SECOND)
    # The complete file is missing exactly 50% of the transactions; the threshold is inclusive.
    env.run(max_missing=50)
    assert env.contents() == finished.contents()


def test_deletion_guard_accepts_empty_file(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, FIRST)
    write_cut_file(env.folder, SECOND, [])
    env.run(max_missing=0)
    assert env.mart(publishing.CURRENT_MART).count() == 4


def test_archived_loads_are_merged_but_skip_quality_checks(spark, tmp_path):
    env = PipelineEnv(spark, tmp_path, *FILES)
    load_pending(env.landing, env.warehouse, night_after)
    assert archiving.archive_old_months(env.warehouse) == ["2024_01"]
    assert failures(env.run()) == {"amount_not_null": 2}
    assert (
        sorted(
            collect_tuples(env.mart(publishing.CHANGE_SUMMARY_MART).drop("_batch_id"))
        )
        == EVENT_COUNTS
    )


def test_import_and_archive_are_retryable_and_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    raw_df = make_raw_df(spark)
    warehouse.create()
    with failing_commits(lambda path: True), pytest.raises(Stopped):
        archiving.import_raw(warehouse, raw_df)
    archiving.import_raw(warehouse, raw_df)
    with failing_commits(lambda path: True), pytest.raises(Stopped):
        archiving.archive_old_months(warehouse)
    # Truncate the uncommitted copy to simulate a partial write after a lost connection.
    partial_file = next((tmp_path / "archive").rglob("*.parquet"))
    partial_file.write_bytes(partial_file.read_bytes()[:100])
    assert collect_multiset(
        warehouse.all_rows().select(raw_df.columns)
    ) == collect_multiset(raw_df)

    retained_files = {
        file for file in warehouse.raw.read().inputFiles() if "2024_02" in file
    }
    for _ in range(2):
        archiving.import_raw(warehouse, raw_df)
        archiving.archive_old_months(warehouse)
        assert set(warehouse.raw.read().inputFiles()) == retained_files
    assert collect_multiset(
        warehouse.all_rows().select(raw_df.columns)
    ) == collect_multiset(raw_df)
    assert (warehouse.archive.months(), warehouse.raw.months()) == (
        ["2024_01"],
        ["2024_02"],
    )


@pytest.mark.parametrize(("months", "writes", "sorts"), [(3, 5, 0), (9, 2, 2)])
def test_copying_month_partitions_never_sorts_entire_input_split(
    spark, tmp_path, months, writes, sorts
):
    timestamps = [f"2023-{month:02d}-15T00:00:00Z" for month in range(1, months + 1)]
    raw_df = make_raw_df(spark).withColumn("_loaded_at", F.explode(F.lit(timestamps)))
    raw_df = raw_df.withColumn("_loaded_at", F.col("_loaded_at").cast("timestamp"))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create()
    single_writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": "0"}
    with settings(spark, single_writer_conf), executed_plans(spark) as plans:
        archiving.import_raw(warehouse, raw_df)
        archived_months = archiving.archive_old_months(warehouse)
    write_plans = [plan for plan in plans if "WriteFiles" in plan]
    sort_plans = [plan for plan in write_plans if "Sort " in plan]
    assert (len(write_plans), len(sort_plans)) == (writes, sorts)
    assert all("REBALANCE" in plan for plan in sort_plans)
    assert archived_months == [f"2023_{month:02d}" for month in range(1, months)]
    assert warehouse.raw.months() == [f"2023_{months:02d}"]
    assert warehouse.archive.stored.unused_folders() == []
    assert collect_multiset(
        warehouse.all_rows().select(raw_df.columns)
    ) == collect_multiset(raw_df)
