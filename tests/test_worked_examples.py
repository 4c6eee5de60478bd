"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutbook.queries.catalog import named_queries
from cutbook.schemas import HISTORY_SCHEMA, LEDGER_SCHEMA, RAW_SCHEMA, REQUEST_SCHEMA
from cutbook.sources import tables
from tests.scenario import CUTS, FILES, FIRST, SECOND, write_cut_file, make_raw_df
from tests.support import collect_multiset, collect_dicts

SCHEMAS = {
    "history": (tables.HISTORY, HISTORY_SCHEMA),
    "flagged": (tables.HISTORY, f"{HISTORY_SCHEMA}, is_deleted string"),
    "raw": (tables.RAW, RAW_SCHEMA),
    "ledger": (tables.LEDGER, LEDGER_SCHEMA),
    "requests": (tables.REQUESTS, REQUEST_SCHEMA),
}


def day_to_timestamp(day: int | None) -> datetime | None:
    return day and datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day - 1)


def version(
    version_number, txn_id=None, start=1, end=None, amount=None, on=None, **overrides
) -> dict:
    """Build a history row, by default an inflow for client C and product P. Times are day numbers."""
    return {
        "version_id": version_number,
        "transaction_id": txn_id or f"t{version_number}",
        "id_cliente": "C",
        "product": "P",
        "type": "entrada",
        "amount": amount and Decimal(amount),
        "row_hash": str(amount),
        "movement_date": on and day_to_timestamp(on).date(),
        "valid_from": day_to_timestamp(start),
        "valid_to": day_to_timestamp(end),
    } | overrides


def make_request_row(
    request_id, endpoint="/transactions", client_id=None, limit=None, offset=None, at=1
) -> dict:
    values = (request_id, day_to_timestamp(at), endpoint, client_id, limit, offset)
    return dict(zip(StructType.fromDDL(REQUEST_SCHEMA).names, values, strict=True))


def load(filename: str, at: int) -> dict:
    return {
        "filename": filename,
        "batch_id": filename,
        "processed_at": day_to_timestamp(at),
    }


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a helper that exports tables, runs a named query and returns selected columns as a set."""

    def run_query(
        query_name: str, columns: str, *query_args, **input_tables
    ) -> set[tuple]:
        for table_key, rows in input_tables.items():
            table, schema = SCHEMAS[table_key]
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(arrow_table, tables.export_path(str(tmp_path), table))
        row_counts = collect_multiset(
            named_queries()[query_name](spark, str(tmp_path), *query_args).select(
                columns.split()
            )
        )
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_query


def test_find_quick_reversals(ask):
    history = [
        version(1, amount=5, on=1),
        version(2, amount=5, on=1, type="salida"),
        version(3, amount=5, on=8),
        version(4, amount=5, on=16, type="salida"),
        version(5, amount=6, on=2, type="salida"),
        version(6, amount=5, on=15, end=2),
    ]
    actual = ask(
        "quick_reversals",
        "version_id original_version_id days_between",
        history=history,
    )
    assert actual == {(2, 1, 0), (3, 2, 7)}


def test_find_amount_outliers(ask):
    amounts = ["0.10", "0.11", "10", "20", "999.99", "-1000", "0", None]
    history = [
        version(version_number, amount=amount)
        for version_number, amount in enumerate(amounts)
    ]
    actual = ask(
        "amount_outliers", "version_id typical_amount direction", history=history
    )
    assert actual == {(0, 10, "low"), (5, 10, "high")}


def test_find_rekeyed_transactions(ask):
    rekeyed = [
        version(1, end=2, amount=5, on=1),
        version(2, start=2, amount=5, on=3, fund="F"),
    ]
    ambiguous = [
        version(3, end=2, amount=7),
        *(version(n, start=2, amount=7) for n in (4, 5)),
    ]
    columns = "old_version_id new_version_id changed_at changed_fields"
    actual = ask("rekeyed_transactions", columns, history=rekeyed + ambiguous)
    assert actual == {(1, 2, day_to_timestamp(2), "movement_date,fund")}


def test_find_reverted_corrections(ask):
    alternating = [version(n, "a", n, n + 1, amount=1 + n % 2) for n in (1, 2, 3, 4)]
    with_gap = [
        version(5, "b", 1, 2, 1),
        version(6, "b", 2, 3, 2),
        version(7, "b", 4, None, 1),
    ]
    columns = "version_id withdrawn_amount restored_amount seconds_in_force"
    actual = ask("reverted_corrections", columns, history=alternating + with_gap)
    assert actual == {(2, 1, 2, 86_400), (3, 2, 1, 86_400)}


def test_late_movements(ask):
    initial_and_corrected = [version(1, "a", 1, 5, on=1), version(2, "a", 5, on=1)]
    later_inserts = [
        version(n, start=5, on=on) for n, on in [(3, 4), (4, 4), (5, 6), (6, 1)]
    ]
    columns = "delay_days transaction_count cumulative_share"
    actual = ask(
        "late_movements", columns, history=initial_and_corrected + later_inserts
    )
    assert actual == {(-1, 1, 0.25), (1, 2, 0.75), (4, 1, 1.0)}


def test_cut_rollforward(spark, ask):
    count_columns = "new_count corrected_count deleted_count unchanged_count"
    net_columns = "opening_net added_net adjusted_net removed_net closing_net"
    expected = [
        "4 0 0 0     0    70     0   0  70",
        "2 1 2 1    70  5.01  -5.5  10  59.51",
        "2 1 0 3 59.51    10   5.5   0  75.01",
    ]
    actual = ask(
        "cut_rollforward",
        f"{count_columns} {net_columns}",
        raw=collect_dicts(make_raw_df(spark)),
    )
    assert actual == {tuple(map(Decimal, row.split())) for row in expected}


def test_page_requests_and_serve_from_marts(ask):
    history = [
        version(1, amount=1, id_cliente="D"),
        version(2, amount=20),
        version(3),
        version(4, amount=4000, end=2),
    ]
    page_requests = [
        make_request_row(1),
        make_request_row(2, limit=5, offset=1),
        make_request_row(3, offset=3),
        make_request_row(4, limit=-1),
    ]
    client_by_request_id = {5: "C", 6: "c", 7: None}
    client_requests = [
        make_request_row(n, "/transactions_by_client", client_id, -1)
        for n, client_id in client_by_request_id.items()
    ]
    requests = [
        *page_requests,
        *client_requests,
        make_request_row(8, "/files_processed"),
        make_request_row(9, "/other"),
    ]
    columns = "request_id accepted row_count first_version_id last_version_id"
    assert ask("page_requests", columns, history=history, requests=requests) == {
        (1, True, 3, 2, 1),
        (2, True, 2, 3, 1),
        (3, True, 0, None, None),
        (4, False, 0, None, None),
    }
    columns = "request_id status row_count total_amount"
    ledger = [load("x", 1), load("y", 2)]
    assert ask("serve_from_marts", columns, ledger=ledger) == {
        (1, "ok", 3, 21),
        (2, "ok", 2, 1),
        (3, "ok", 0, 0),
        (4, "rejected", 0, 0),
        (5, "ok", 2, 20),
        (8, "ok", 2, 0),
        *((request_id, "not_found", 0, 0) for request_id in (6, 7, 9)),
    }


def test_client_lookups_as_of(ask):
    history = [
        version(1, "a", 2, 4, 1),
        version(2, "a", 4, None, 10),
        version(3, "b", 3, 3, 100),
    ]
    lookups = [("C", 1), ("C", 3), ("C", 4), (" C", 4)]
    requests = [
        make_request_row(n, "/transactions_by_client", client_id, at=at)
        for n, (client_id, at) in enumerate(lookups)
    ]
    columns = "request_id found transaction_count total_amount"
    actual = ask("client_lookups_as_of", columns, history=history, requests=requests)
    assert actual == {
        (0, False, 0, 0),
        (1, True, 1, 1),
        (2, True, 1, 10),
        (3, False, 0, 0),
    }


def test_product_totals_over_time(ask):
    history = [
        version(1, start=2, end=4, amount=10),
        version(2, start=2, amount=3, type="salida"),
        version(3, start=3, amount=1, id_cliente="D"),
    ]
    ledger = [load("before", 1), load("first", 2), load("second", 4)]
    columns = "filename transaction_count client_count net_amount"
    actual = ask("product_totals_over_time", columns, history=history, ledger=ledger)
    assert actual == {("first", 2, 1, 7), ("second", 2, 2, -2)}


def test_compute_monthly_balances(ask):
    history = [
        version(1, amount=30, movement_date=date(2024, 11, 21)),
        version(2, amount=10, movement_date=date(2025, 1, 31), type="salida"),
        version(3, amount=99, movement_date=date(2025, 2, 1)),
    ]
    columns = "month_start transaction_count opening_balance closing_balance avg_daily_balance"
    assert ask("monthly_balances", columns, history=history, ledger=[]) == {
        (date(2024, 11, 1), 1, 0, 30, 10),
        (date(2024, 12, 1), 0, 30, 30, 30),
        (date(2025, 1, 1), 1, 30, 20, Decimal("29.68")),
    }


def test_key_migration_splits_version_overlapped_by_spelling_variant(ask):
    history = [version(1, product="A  b"), version(2, start=3, end=5, product="a b")]
    columns = "old_version_id product valid_from valid_to"
    assert ask("migrate_history_keys", columns, history=history) == {
        (1, "a b", day_to_timestamp(1), day_to_timestamp(3)),
        (2, "a b", day_to_timestamp(3), day_to_timestamp(5)),
        (1, "a b", day_to_timestamp(5), None),
    }


def test_string_flag_marks_deletions_except_for_first_row_per_client(ask):
    flags = ["True", " TRUE ", "false", None]
    flagged = [
        version(n, start=n, is_deleted=flag) for n, flag in enumerate(flags, start=1)
    ]
    assert ask(
        "history_by_client", "version_id is_deleted event_type", flagged=flagged
    ) == {
        (1, True, "new"),
        (2, True, "deleted"),
        (3, False, "corrected"),
        (4, False, "corrected"),
    }
    summary = ask("insights_by_change_as_coded", "event_type event_count")
    assert summary == {("new", 1), ("deleted", 1), ("corrected", 2)}


def test_detects_and_repairs_duplicates_in_corrupt_history(ask):
    history = [
        version(1, "a"),
        version(2, "a", 3),
        version(3, "b", 2, 2),
        version(4, "b", 4),
    ]
    duplicates = ask(
        "duplicate_current_transactions", "transaction_id row_count", history=history
    )
    assert duplicates == {("a", 2)}
    repaired = ask("repair_history", "version_id valid_to", ledger=[])
    assert repaired == {(1, day_to_timestamp(3)), (2, None), (4, None)}


def test_diff_history_between(ask):
    reverted = [
        version(1, "a", 1, 3, 1),
        version(2, "a", 3, 4, 2),
        version(3, "a", 4, None, 1),
    ]
    corrected = [version(4, "b", 1, 3, 1), version(5, "b", 3, None, 2)]
    history = [
        *reverted,
        *corrected,
        version(6, "c", 1, 5),
        version(7, "d", 5),
        version(8, "e", 6),
    ]
    actual = ask(
        "changes_between",
        "transaction_id outcome",
        day_to_timestamp(2),
        3,
        history=history,
    )
    assert actual == {("b", "corrected"), ("c", "deleted"), ("d", "new")}


def test_product_spellings_and_get_flow_products(ask):
    history = [
        *(version(version_number, product="CDT", on=1) for version_number in (1, 2)),
        version(3, product="cdt", on=1, amount=4, type="salida"),
        version(4, product="undated"),
    ]
    columns = "product usual_spelling transaction_count net_amount"
    assert ask("product_spellings", columns, history=history) == {("cdt", "CDT", 1, -4)}
    assert ask("flow_products", "series_no product") == {(1, "CDT"), (2, "cdt")}


def test_stage_latest_cut_skips_later_load_without_client_ids(spark, ask):
    invalid_row = {
        "_row_index": 0,
        "_source_file": "z",
        "_batch_id": "z",
        "_loaded_at": day_to_timestamp(1),
    }
    raw = [*collect_dicts(make_raw_df(spark, CUTS[:1])), invalid_row]
    actual = ask("latest_cut", "id_cliente amount", raw=raw)
    assert actual == {("C1", 100), ("C1", 40), ("C2", 10), ("C2", 0)}


def test_unreadable_formats(spark, ask):
    actual = ask(
        "unreadable_formats",
        "column_name shape row_count",
        raw=collect_dicts(make_raw_df(spark)),
    )
    assert actual == {("amount", "a/a", 2), ("date", "a", 2)}


def test_resent_file_changes(spark, ask, tmp_path):
    write_cut_file(tmp_path, FIRST, FILES[SECOND])
    raw = collect_dicts(make_raw_df(spark))
    ledger = [load(FIRST, 1) | {"batch_id": CUTS[0].batch_id}]
    assert ask(
        "resent_file_changes", "outcome old_amount new_amount", raw=raw, ledger=ledger
    ) == {
        ("corrected", 40, Decimal("45.5")),
        ("deleted", 10, None),
        ("deleted", 0, None),
        ("new", None, None),
        ("new", None, Decimal("5.01")),
    }
