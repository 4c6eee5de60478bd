"""Tests for query behaviour beyond the default result: parameters, warnings and file exports."""

from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from cutbook.jobs.publishing import export_by_date
from cutbook.plans.lookups import ClientNotFound, get_client_transactions
from cutbook.plans.pivots import pivot_by_fund
from cutbook.queries import feed, lookups, marts, money, quality, runs
from cutbook.sources import tables
from tests.support import collect_multiset, table, collect_tuples


def test_unknown_client_warns_or_raises_when_required(spark, sample):
    with pytest.warns(ClientNotFound):
        assert lookups.transactions_by_client(spark, sample, "nobody").isEmpty()
    with pytest.raises(ClientNotFound):
        get_client_transactions(
            tables.read_open_versions(spark, sample), "nobody", required=True
        )


def test_export_is_sorted_by_date_across_files(spark, large_sample, tmp_path):
    current_df = tables.read_open_versions(spark, large_sample)
    export_by_date(current_df, str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in rows] == list(range(1, current_df.count() + 1))
    sort_keys = [
        (str(row["movement_date"]), row["transaction_id"], row["version_id"])
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_state_as_of_is_empty_before_history_and_current_after(spark, sample):
    assert lookups.state_as_of(
        spark, sample, datetime(2000, 1, 1, tzinfo=UTC)
    ).isEmpty()
    final_state_df = lookups.state_as_of(
        spark, sample, datetime(2100, 1, 1, tzinfo=UTC)
    )
    current_ids_df = (
        tables.read_open_versions(spark, sample).select("transaction_id").distinct()
    )
    assert collect_multiset(
        final_state_df.select("transaction_id")
    ) == collect_multiset(current_ids_df)


def test_product_filter_preserves_series_number(spark, awkward):
    all_series_df = money.product_flow_series(spark, awkward)
    product_rows = collect_multiset(money.product_flow_series(spark, awkward, "cdt"))
    assert product_rows and product_rows == collect_multiset(
        all_series_df.where("product = 'cdt'")
    )


def test_fund_matrix_counts_all_movements_with_custom_fund_list(spark, awkward):
    matrix_df = marts.product_fund_matrix(spark, awkward, ["dólar global"])
    assert matrix_df.columns == ["product", "dolar_global", "other_fund", "no_fund"]
    assert (
        sum(sum(row[1:]) for row in collect_tuples(matrix_df))
        == tables.read_open_versions(spark, awkward).count()
    )


def test_fund_pivot_resolves_column_name_collisions(spark):
    colliding_names = [
        "dólar",
        "dolar",
        "Dolar",
        "dolar 2",
        "no fund",
        "other_fund",
        "product",
        "",
        "%",
    ]
    funds = [*sorted(colliding_names + [f"fund {index}" for index in range(241)]), None]
    rows = [
        ("CDT", fund) for count, fund in enumerate(funds, start=1) for _ in range(count)
    ]
    matrix_df = pivot_by_fund(table(spark, rows, "product string, fund string"))
    assert len({name.lower() for name in matrix_df.columns}) == 253
    assert collect_tuples(matrix_df) == [("CDT", *range(1, 251), 0, 251)]


def test_published_pivot_has_unique_column_name_per_fund(spark, awkward):
    fund_columns = set(
        collect_tuples(
            runs.publish_fund_pivot(spark, awkward).select("fund", "column_name")
        )
    )
    column_names = {name.lower() for _, name in fund_columns} - {"product"}
    funds_df = tables.read_open_versions(spark, awkward).select("fund").distinct()
    assert len(column_names) == len(fund_columns) == funds_df.count()


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (marts.insights_by_change, ["_source_file", "event_type"]),
        (marts.insights_by_change_as_coded, ["_source_file", "event_type"]),
        (marts.product_fund_volume, ["product", "fund"]),
        (money.net_flow, ["movement_date", "product"]),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, awkward, query, order):
    result = query(spark, awkward).toArrow().select(order)
    sort_keys = [
        [(value is None, value) for value in row] for row in collect_tuples(result)
    ]
    assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)


def test_logs_warning_only_when_zero_amounts_exist(spark, sample, empty, caplog):
    quality.zero_amount_movements(spark, empty)
    assert "amount of zero" not in caplog.text
    zero_count = quality.zero_amount_movements(spark, sample).count()
    assert (
        zero_count
        and f"{zero_count} staged movements have a type and an amount of zero"
        in caplog.text
    )


@pytest.mark.parametrize("client", ["CLI0000007", " CLI0000007 ", ""])
def test_layer_counts_for_client_match_unfiltered_row(spark, awkward, client):
    all_rows = collect_tuples(lookups.layer_counts(spark, awkward))
    (expected,) = [row for row in all_rows if row[0] == client]
    assert collect_tuples(lookups.layer_counts(spark, awkward, client)) == [expected]


def test_deletion_guard_respects_threshold(spark, sample):
    def count_rejected_cuts(threshold_pct: float) -> int:
        return (
            feed.cut_deletion_guard(spark, sample, threshold_pct)
            .where("NOT accepted")
            .count()
        )

    assert count_rejected_cuts(100) == 0 < count_rejected_cuts(10)
