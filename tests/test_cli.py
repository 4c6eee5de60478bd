"""End-to-end CLI tests, from ingesting landing files to saving a report."""

import csv
import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from cutbook import cli
from cutbook.operators.checks import ChecksFailed
from cutbook.queries.catalog import named_queries
from cutbook.queries.quality import history_violations, rejected_values
from cutbook.sources import tables
from cutbook.sources.warehouse import Warehouse
from cutbook.streaming.cuts import NetFlowDashboard
from cutbook.streaming.loads import whole_loads
from tests.scenario import FIRST, SECOND, write_cut_file, make_raw_df
from tests.support import collect_multiset, collect_tuples


@pytest.fixture
def cutbook(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the shared session, checks exit status and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_warehouse_lifecycle(spark, cutbook, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "saved"
    warehouse = Warehouse(spark, str(warehouse_dir))
    write_cut_file(landing_dir, FIRST)
    cutbook("load", landing_dir, warehouse_dir, "--backfill")
    assert cutbook("query", "merge_preview", warehouse_dir).count("|new") == 4
    assert "amount_not_zero_when_typed" in cutbook(
        "run", landing_dir, warehouse_dir, "--backfill"
    )
    write_cut_file(landing_dir, SECOND)
    assert SECOND in cutbook(
        "query", "profile_cut_files", warehouse_dir, "--set", f"landing={landing_dir}"
    )
    cutbook("watch", landing_dir, warehouse_dir, "--backfill")
    assert "amount_not_null" in cutbook("publish", warehouse_dir)
    assert spark.table("marts.fct_historical_transactions").count() == 9
    cutbook(
        "query",
        "transactions_by_client",
        warehouse_dir,
        "--set",
        "client=C1",
        "--output",
        output_dir,
    )
    assert spark.read.parquet(str(output_dir)).count() == 3

    cutbook("archive", warehouse_dir)
    cutbook("trail", warehouse_dir)
    assert (warehouse.archive.months(), warehouse.trail.read().count()) == (
        ["2024_01"],
        9,
    )

    event_count_sql = (
        "SELECT sum(event_count) || ' events' FROM marts.insights_by_change_trx"
    )
    cutbook("rollback", warehouse_dir, "2024-01-31T12:00")
    assert "4 events" in cutbook("sql", warehouse_dir, event_count_sql)
    cutbook("trail", warehouse_dir)
    assert Warehouse(spark, str(warehouse_dir)).trail.read().count() == 4
    cutbook("rebuild", warehouse_dir)
    assert "9 events" in cutbook("sql", warehouse_dir, event_count_sql)
    cutbook("trail", warehouse_dir)
    assert collect_multiset(
        Warehouse(spark, str(warehouse_dir)).trail.read()
    ) == collect_multiset(warehouse.trail.read())

    cutbook("migrate", warehouse_dir, "product", "label")
    assert "|cdt" in cutbook("query", "transactions_page", warehouse_dir)

    active_paths = {
        location.path for location in warehouse.history.stored.reopened().folders()
    }
    unused_paths = set(cutbook("unused", warehouse_dir).splitlines())
    assert unused_paths and not unused_paths & active_paths


def test_rejected_cut_can_be_discarded_or_accepted(spark, cutbook, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    for filename in (FIRST, SECOND):
        write_cut_file(landing_dir, filename)
    cutbook("run", landing_dir, warehouse_dir, "--max-missing", 10, status=1)
    with pytest.raises(StreamingQueryException, match=f"{SECOND} lacks 2 of 4"):
        cutbook("watch", landing_dir, warehouse_dir, "--max-missing", 10)
    cutbook("discard", warehouse_dir, SECOND)
    assert collect_multiset(
        tables.ledger(spark, str(warehouse_dir)).select("filename")
    ) == {(FIRST,): 1}
    cutbook("run", landing_dir, warehouse_dir)
    assert tables.history(spark, str(warehouse_dir)).count() == 7


def test_export_can_be_imported_and_repaired(spark, cutbook, tmp_path, awkward):
    cutbook("adopt", awkward, tmp_path)
    warehouse_dir = str(tmp_path)
    assert (
        tables.history(spark, warehouse_dir).count()
        == tables.history(spark, awkward).count()
    )
    total_raw_count = tables.raw(spark, warehouse_dir, with_unfinished=True).count()
    assert (
        tables.raw(spark, warehouse_dir).count()
        < total_raw_count
        == tables.raw(spark, awkward).count()
    )

    cutbook("compact", tmp_path)
    assert collect_multiset(
        history_violations(spark, warehouse_dir)
    ) == collect_multiset(history_violations(spark, awkward))
    cutbook("repair", tmp_path)
    assert history_violations(spark, warehouse_dir).isEmpty()


def test_adopt_rejects_history_without_valid_to_column(
    spark, cutbook, tmp_path, awkward, capsys
):
    export_dir = str(tmp_path / "export")
    warehouse_dir = tmp_path / "warehouse"
    for table_name in (tables.RAW, tables.LEDGER, tables.HISTORY):
        df = spark.read.parquet(tables.export_path(awkward, table_name))
        df.drop("valid_to").write.parquet(tables.export_path(export_dir, table_name))
    with pytest.raises(SystemExit):
        cutbook("adopt", export_dir, warehouse_dir)
    assert capsys.readouterr().err.endswith(
        "the export lacks snapshot_transactions.valid_to\n"
    )
    assert not warehouse_dir.exists()


def test_follow_streams_raw_rows_into_target_table(spark, cutbook, tmp_path):
    make_raw_df(spark).write.parquet(str(tmp_path / "source"))
    cutbook(
        "follow", "net-flow", tmp_path / "source", tmp_path / "target", "--whole-loads"
    )
    assert (
        NetFlowDashboard(spark, str(tmp_path / "target"), whole_loads).read().count()
        == 3
    )


def test_json_and_csv_output_preserve_edge_case_text(spark, cutbook, tmp_path, awkward):
    def export_and_read(fmt: str) -> list[list[str]]:
        cutbook(
            "query",
            "rejected_values",
            awkward,
            "--output",
            tmp_path / fmt,
            "--format",
            fmt,
        )
        files = (tmp_path / fmt).glob(f"*.{fmt}")
        return [file.read_text("utf-8").splitlines(keepends=True) for file in files]

    expected = [
        value
        for (value,) in collect_tuples(
            rejected_values(spark, awkward).select("raw_value")
        )
    ]
    json_values = [
        json.loads(line)["raw_value"]
        for lines in export_and_read("json")
        for line in lines
    ]
    csv_values = [
        row["raw_value"]
        for lines in export_and_read("csv")
        for row in csv.DictReader(lines)
    ]
    assert Counter(json_values) == Counter(expected)
    assert Counter(csv_values) == Counter(value or "" for value in expected)


def test_lists_all_queries_with_parameters(cutbook):
    output = cutbook("list")
    assert len(output.splitlines()) == 2 * len(named_queries())
    assert "transactions_page [limit] [offset]" in output


def test_failed_check_sets_exit_status(spark, cutbook, monkeypatch, tmp_path):
    def raise_check_failure(*args, **kwargs):
        raise ChecksFailed("a check failed", spark.range(1).toDF("failures"))

    monkeypatch.setattr(cli, "run_daily", raise_check_failure)
    assert "failures" in cutbook("run", tmp_path, tmp_path, status=1)


@pytest.mark.parametrize(
    "words",
    [
        ["query", "net_flow", ".", "--set", "colour=red"],
        ["query", "transactions_page", ".", "--set", "limit=many"],
        ["query", "net_flow", "no-such-folder"],
        ["rebuild", "no-such-warehouse"],
        ["follow", "changes", "source", "target"],
    ],
)
def test_invalid_arguments_exit_with_usage_error(cutbook, words):
    with pytest.raises(SystemExit) as exc_info:
        cutbook(*words)
    assert exc_info.value.code == 2
