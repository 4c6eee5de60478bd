"""Compare each deterministic query with its reference SQL on typical, edge-case and empty data."""

import pytest
from pyspark.sql import Row

from cutbook.operators import joins, ordering
from cutbook.plans import cuts
from cutbook.queries import sql
from cutbook.queries.catalog import named_queries
from cutbook.sources import tables
from cutbook.sources.warehouse import VersionTable
from tests.awkward import CLIENTS
from tests.support import assert_same_table, get_physical_plan, run_sql, settings

# Physical operators that compare all pairs of rows or send rows to Python workers.
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "Python")
# Queries whose plan changes when a group is too large for one task or a table too large to broadcast.
SIZE_DEPENDENT_QUERIES = (
    "amount_outliers",
    "client_lookups_as_of",
    "client_running_balance",
    "correction_details",
    "current_by_date_export",
    "cut_rollforward",
    "history_by_client",
    "history_by_transaction",
    "history_incremental",
    "history_violations",
    "insights_by_product",
    "migrate_history_keys",
    "movement_lineage",
    "page_requests",
    "rebuild_history",
    "repair_history",
    "resume_after_stop",
    "reverted_corrections",
    "serve_from_marts",
    "trace_client",
    "version_lifetimes",
)


def assert_matches_sql(spark, name: str, folder: str) -> None:
    expected = run_sql(folder, sql.statement(name))
    actual_df = named_queries()[name](spark, folder)
    if name in sql.OPEN_COLUMNS:
        actual_df = actual_df.drop(sql.OPEN_COLUMNS[name])
    assert_same_table(actual_df.toArrow(), expected)
    plan = get_physical_plan(actual_df)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


@pytest.mark.parametrize("export", ["sample", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, request, name, export):
    assert_matches_sql(spark, name, request.getfixturevalue(export))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_data_plan_matches_reference_sql(spark, monkeypatch, lopsided, name):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(
        cuts, "hot_keys", lambda sample, keys: [Row(id_cliente=CLIENTS[0])]
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(spark, name, lopsided)


@pytest.mark.parametrize("export", ["sample", "lopsided"])
@pytest.mark.parametrize("name", ["snapshot_merge", "resume_after_stop"])
def test_merge_with_skewed_keys_isolated_matches_reference_sql(
    spark, monkeypatch, request, name, export
):
    folder = request.getfixturevalue(export)
    counts_df = (
        tables.read_open_versions(spark, folder).groupBy("transaction_id").count()
    )
    skewed_ids = [
        row.transaction_id
        for row in counts_df.orderBy("count", ascending=False).take(20)
    ]
    monkeypatch.setattr(
        VersionTable, "crowded_transactions", lambda history: skewed_ids
    )
    assert_matches_sql(spark, name, folder)
