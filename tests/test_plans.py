"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cutbook.jobs.history import merge_pending_loads, merge_loads, update_audit_trail
from cutbook.jobs.publishing import publish_marts
from cutbook.plans.comparisons import evaluate_deletion_guard
from cutbook.plans.cuts import list_raw_loads, list_cuts, filter_by_loads
from cutbook.plans.events import label_by_transaction
from cutbook.plans.history import build_history
from cutbook.queries import feed, lookups, marts, money, quality, runs
from cutbook.schemas import CURRENT_MART, LABELLED_HISTORY_MART, RAW_SCHEMA
from cutbook.sources import tables
from cutbook.sources.warehouse import VersionTable
from tests.scenario import CUTS, make_raw_df
from tests.support import (
    collect_multiset,
    executed_plans,
    get_final_plan,
    count_started_jobs,
    settings,
    table,
    collect_tuples,
)

SHUFFLE_EXCHANGE = "Exchange hashpartitioning"
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_staging_deduplicates_before_single_shuffle(spark, sample):
    post_shuffle, pre_shuffle = get_final_plan(
        marts.stage_transactions(spark, sample)
    ).split(SHUFFLE_EXCHANGE)
    assert (
        "row_number(), 1, Partial" in pre_shuffle
        and "row_number(), 1, Final" in post_shuffle
    )


def test_merge_shuffles_cut_once_without_shuffling_stored_versions(spark, sample):
    raw_df = tables.raw(spark, sample)
    history = tables.create_warehouse_from_export(spark, sample).history
    first_cut, second_cut = list_cuts(raw_df)[:2]
    merge_loads(history, raw_df, [first_cut], [first_cut])
    with settings(spark, NO_AUTO_BROADCAST_CONF), executed_plans(spark) as plans:
        merge_loads(history, raw_df, [second_cut], [second_cut])
    (plan,) = [plan for plan in plans if "FileScan" in plan]
    stored_side, cut_side = plan.split("Bucketed: true")
    assert "SortMergeJoin" in stored_side and "Exchange" not in stored_side
    assert cut_side.count("Exchange") == 1


def test_skewed_transaction_is_detected_once_and_excluded_from_join(spark, tmp_path):
    raw_df = make_raw_df(spark)
    history = VersionTable(spark, str(tmp_path / "history"))
    versions_df = build_history(raw_df, CUTS[:1]).cache()
    unchanged_df = versions_df.where("amount = 100")
    duplicates_df = unchanged_df.withColumn(
        "version_id", F.explode(F.sequence(F.lit(1000), F.lit(30_999)))
    )
    versions_df.union(duplicates_df).write.parquet(str(tmp_path / "damaged"))
    history.adopt(str(tmp_path / "damaged"))
    for cut in CUTS[1:]:
        merge_loads(history, raw_df, [cut], [cut])
        assert history.stored.notes()["crowded"] == [
            unchanged_df.first().transaction_id
        ]
    assert history.open_versions().count() == 30_006


def test_rebuild_shuffles_once_unless_skew_requires_early_deduplication(spark):
    raw_df = make_raw_df(spark)
    # The duplicates of the first row precede it in the file, so they do not affect the result.
    row_indexes = F.explode(F.sequence(F.lit(-30_000), F.lit(-1)))
    skewed_raw_df = raw_df.union(raw_df.limit(1).withColumn("_row_index", row_indexes))
    baseline_df = build_history(raw_df, CUTS)
    deduplicated_df = build_history(skewed_raw_df, CUTS)
    assert get_final_plan(baseline_df).count(SHUFFLE_EXCHANGE) == 1
    assert (
        "row_number(), 1, Partial"
        in get_final_plan(deduplicated_df).split(SHUFFLE_EXCHANGE)[2]
    )
    assert collect_multiset(baseline_df) == collect_multiset(deduplicated_df)


def test_audit_trail_shuffles_cuts_once_without_id_or_lineage_columns(spark, sample):
    raw_df = tables.raw(spark, sample)
    audit_trail = tables.create_empty_warehouse(spark).trail
    cuts = list_cuts(raw_df)
    for loaded_cuts in (cuts[:2], cuts[:3]):
        with executed_plans(spark) as plans:
            update_audit_trail(audit_trail, filter_by_loads(raw_df, loaded_cuts))
        post_shuffle, pre_shuffle = plans[-1].split(SHUFFLE_EXCHANGE)
        assert "AS transaction_id" in post_shuffle
        assert not re.search(r"md5.* AS transaction_id", pre_shuffle)
        (scan,) = find_raw_table_scans([pre_shuffle])
        assert "_source_file" not in scan


def test_merge_of_multiple_cuts_shuffles_once(spark, sample):
    raw_df = tables.raw(spark, sample)
    history = tables.create_empty_warehouse(spark).history
    cuts = list_cuts(raw_df)
    for pending_cuts in (cuts[:2], cuts[2:4]):
        with settings(spark, NO_AUTO_BROADCAST_CONF), executed_plans(spark) as plans:
            merge_loads(history, raw_df, pending_cuts, pending_cuts)
        (plan,) = [
            plan for plan in plans if "FileScan" in plan and "WriteFiles" in plan
        ]
        assert plan.count(SHUFFLE_EXCHANGE) == 1


def find_raw_table_scans(plans: list[str]) -> list[str]:
    lines = [line for plan in plans for line in plan.splitlines()]
    return [line for line in lines if "FileScan" in line and tables.RAW in line]


@pytest.mark.parametrize(
    "query", [quality.run_quality_checks, quality.zero_amount_movements]
)
def test_quality_checks_scan_raw_once_and_prune_description(spark, sample, query):
    with executed_plans(spark) as plans:
        query(spark, sample).toArrow()
    (scan,) = find_raw_table_scans(plans)
    assert "description" not in scan


@pytest.mark.parametrize(
    ("query", "count"),
    [
        (feed.latest_cut, 1),
        (feed.merge_preview, 1),
        (runs.snapshot_merge, 1),
        (feed.diff_latest_cuts, 2),
    ],
)
def test_latest_cut_queries_skip_older_loads_via_predicate_pushdown(
    spark, sample, query, count
):
    raw_df = tables.raw(spark, sample)
    oldest_needed = list_cuts(raw_df)[-count]
    older_batch_ids = [
        load.batch_id for load in list_raw_loads(raw_df) if load < oldest_needed
    ]
    with executed_plans(spark) as plans:
        query(spark, sample).toArrow()
    data_scans = [scan for scan in find_raw_table_scans(plans) if "id_cliente" in scan]
    pushed_filters = [
        scan.split("PushedFilters")[1].split("ReadSchema")[0] for scan in data_scans
    ]
    assert (
        older_batch_ids
        and pushed_filters
        and all("_batch_id," in filters for filters in pushed_filters)
    )
    assert not any(
        batch_id in filters
        for filters in pushed_filters
        for batch_id in older_batch_ids
    )


def test_deletion_guard_uses_single_pass_and_rescans_two_cuts_after_rejection(
    spark, tmp_path
):
    rows = [
        (
            client,
            f"C{client}",
            *[None] * 7,
            "file",
            f"load-{day:03}",
            CUTS[0].at + timedelta(day),
        )
        for day in range(200)
        for client in range(day, day + (5 if day == 120 else 40))
    ]
    table(spark, rows, RAW_SCHEMA).write.parquet(
        tables.export_path(str(tmp_path), tables.RAW)
    )
    with executed_plans(spark) as plans:
        results = collect_tuples(
            evaluate_deletion_guard(tables.raw(spark, str(tmp_path)))
        )
    assert results[119:122] == [
        ("load-119", 40, "load-118", 1, True),
        ("load-120", 5, "load-119", 35, False),
        ("load-121", 40, "load-119", 2, True),
    ]
    _, _, scan_after_rejection = find_raw_table_scans(plans)
    assert "In(_batch_id, [load-119,load-121])" in scan_after_rejection


def test_daily_run_over_three_files_stays_within_job_limit(spark, sample):
    initial_job_count = count_started_jobs(spark)
    runs.daily_run(spark, sample)
    assert count_started_jobs(spark) - initial_job_count <= 40


def test_daily_run_scans_external_history_once_each_to_profile_merge_and_label(
    spark, sample
):
    with executed_plans(spark) as plans:
        runs.daily_run(spark, sample)
    lines = [line for plan in plans for line in plan.splitlines()]
    assert sum("FileScan" in line and tables.HISTORY in line for line in lines) == 3


def test_daily_run_scans_valid_marts_for_summary_but_not_for_checks(spark, sample):
    with executed_plans(spark) as plans:
        runs.daily_run(spark, sample)
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    for mart in (CURRENT_MART, LABELLED_HISTORY_MART):
        assert sum(f"/marts/{mart}/" in scan for scan in scans) == 1


def test_transaction_skewed_by_closed_versions_is_labelled_in_slices(spark):
    raw_df = make_raw_df(spark)
    warehouse = tables.create_empty_warehouse(spark)
    history = warehouse.history
    ledger_df = warehouse.ledger.read()
    merge_pending_loads(history, raw_df, ledger_df)
    merge_loads(history, raw_df, CUTS[:2], CUTS[:2])
    assert history.most_versions() == 2

    version_ids = F.explode(F.sequence(F.lit(1000), F.lit(30_999)))
    duplicates_df = (
        history.read().where("amount = 40").withColumn("version_id", version_ids)
    )
    history.replace_all(history.read().union(duplicates_df))
    merge_pending_loads(history, raw_df, ledger_df)
    merge_loads(history, raw_df, CUTS[2:], CUTS[2:])
    assert history.most_versions() > 20_000 and history.crowded_transactions() == []
    with executed_plans(spark) as plans:
        publish_marts(warehouse, "sliced_marts")
    assert any("_slice" in plan for plan in plans)
    expected_df = label_by_transaction(history.read(), ledger_df)
    assert collect_multiset(
        warehouse.mart(LABELLED_HISTORY_MART).read()
    ) == collect_multiset(expected_df)


def test_diff_scans_only_two_cuts_and_joins_without_extra_shuffle(spark, sample):
    plan = get_final_plan(feed.diff_latest_cuts(spark, sample))
    assert plan.count("EqualTo(_batch_id,") == plan.count(SHUFFLE_EXCHANGE) == 2


def test_client_lookup_pushes_down_filters_without_shuffle(spark, sample):
    plan = get_final_plan(lookups.transactions_by_client(spark, sample))
    assert "EqualTo(id_cliente," in plan and "IsNull(valid_to)" in plan
    assert "Exchange" not in plan


def test_first_page_uses_top_k_instead_of_global_sort(spark, sample):
    plan = get_final_plan(lookups.transactions_page(spark, sample))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_net_flow_prunes_unused_columns(spark, sample):
    read_schema = get_final_plan(money.net_flow(spark, sample)).split("ReadSchema: ")[1]
    assert (
        "amount" in read_schema
        and "description" not in read_schema
        and "id_cliente" not in read_schema
    )
