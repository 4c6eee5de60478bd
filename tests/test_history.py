"""Tests for the history jobs: every way of applying cuts must match a reference SCD Type 2 merge."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from cutbook.functions.cleaning import normalize_label
from cutbook.jobs import history
from cutbook.jobs.progress import SnapshotOutOfOrderError
from cutbook.plans.comparisons import preview_merge
from cutbook.plans.cuts import Cut, filter_by_loads
from cutbook.plans.events import extend_labelled_history, label_by_transaction
from cutbook.plans.history import build_history, merge_cuts
from cutbook.plans.staging import stage
from cutbook.schemas import (
    EVENT_COLUMNS,
    HISTORY_SCHEMA,
    LEDGER_SCHEMA,
    RAW_SCHEMA,
    LABELLED_HISTORY_SCHEMA,
)
from cutbook.sources.warehouse import VersionTable
from tests.support import (
    Stopped,
    collect_multiset,
    failing_commits,
    collect_dicts,
    settings,
    table,
    collect_tuples,
)

START = datetime(2025, 1, 1, tzinfo=UTC)
SNAPSHOT_CUTS = [
    Cut(START + timedelta(days=day), f"batch-{day}", f"file-{day}")
    for day in range(1, 7)
]
VERSION_COLUMNS = ("transaction_id", "row_hash", "_batch_id", "valid_from", "valid_to")


@pytest.fixture(scope="module")
def raw(spark):
    """Generate cuts from a small key space so movements often change, disappear and reappear."""
    rng = random.Random(11)
    rows = [
        (index, f"C{rng.randrange(40)}", None, None, rng.choice("1112234"), *[None] * 4)
        + (cut.filename, cut.batch_id, cut.at)
        for cut in SNAPSHOT_CUTS
        for index in range(60)
    ]
    return table(spark, rows, RAW_SCHEMA)


@pytest.fixture(scope="module")
def staged(raw):
    return collect_dicts(stage(raw))


@pytest.fixture
def stored(spark, tmp_path):
    return VersionTable(spark, str(tmp_path / "a [history] of 100%"))


def create_ledger_df(spark, cuts):
    return table(
        spark, [(cut.filename, cut.batch_id, cut.at, 0) for cut in cuts], LEDGER_SCHEMA
    )


def merge_cuts_sequentially(
    staged_rows: list[dict], cuts: list[Cut], initial_versions=()
) -> Counter:
    """Merge each cut on (transaction_id, row_hash): close missing versions and insert those not open."""
    versions = [list(version) for version in initial_versions]
    for cut in cuts:
        cut_rows = [row for row in staged_rows if row["_batch_id"] == cut.batch_id]
        cut_keys = {(row["transaction_id"], row["row_hash"]) for row in cut_rows}
        open_versions = [version for version in versions if version[4] is None]
        for version in open_versions:
            if tuple(version[:2]) not in cut_keys:
                version[4] = cut.at
        new_keys = cut_keys - {tuple(version[:2]) for version in open_versions}
        versions += [[*key, cut.batch_id, cut.at, None] for key in new_keys]
    return Counter(map(tuple, versions))


def collect_version_counts(versions_df) -> Counter:
    return collect_multiset(versions_df.select(*VERSION_COLUMNS))


def test_rebuild_matches_sequential_merge(raw, staged, stored):
    history.rebuild(stored, filter_by_loads(raw, SNAPSHOT_CUTS[4:]))
    history.rebuild(stored, raw)
    assert collect_version_counts(stored.read()) == merge_cuts_sequentially(
        staged, SNAPSHOT_CUTS
    )


@pytest.mark.parametrize(
    "later", [SNAPSHOT_CUTS[4:5], SNAPSHOT_CUTS[4:]], ids=["one cut", "two cuts"]
)
def test_merge_handles_multiple_open_versions_per_transaction(
    spark, raw, staged, later
):
    open_versions = [
        (*version[:-1], None)
        for version in collect_tuples(build_history(raw, SNAPSHOT_CUTS[:4]))
    ]
    corrupt_df = table(spark, open_versions + open_versions[:20], HISTORY_SCHEMA)
    expected = merge_cuts_sequentially(
        staged, later, collect_version_counts(corrupt_df).elements()
    )
    assert (
        collect_version_counts(merge_cuts(corrupt_df, raw, later, 10_000)) == expected
    )


def test_incremental_merge_resumes_after_failed_commit(spark, raw, staged, stored):
    empty_load = Cut(START + timedelta(days=2, hours=1), "no-rows", "empty-file")
    completed_loads = [*SNAPSHOT_CUTS[:2], empty_load, *SNAPSHOT_CUTS[3:]]
    history.merge_pending_loads(
        stored, raw, create_ledger_df(spark, completed_loads[:3])
    )
    rows_before = collect_multiset(stored.read())
    with failing_commits(lambda path: True), pytest.raises(Stopped):
        history.merge_pending_loads(
            stored, raw, create_ledger_df(spark, completed_loads)
        )
    assert collect_multiset(stored.read()) == rows_before

    for _ in range(2):
        history.merge_pending_loads(
            stored, raw, create_ledger_df(spark, completed_loads)
        )
        assert collect_version_counts(stored.read()) == merge_cuts_sequentially(
            staged, SNAPSHOT_CUTS[:2] + SNAPSHOT_CUTS[3:]
        )


@pytest.mark.parametrize("copies", [0, 2, 30_000])
def test_adopt_handles_empty_history_nulls_and_duplicates(
    spark, tmp_path, stored, copies
):
    # Synthetic corrupt history: duplicates of one open version with null attributes.
    loaded_at, batch_id, filename = SNAPSHOT_CUTS[1]
    version = (
        7,
        "t",
        "C1",
        *[None] * 7,
        "h",
        filename,
        batch_id,
        loaded_at,
        loaded_at,
        None,
    )
    table(spark, [version] * copies, HISTORY_SCHEMA).write.parquet(
        str(tmp_path / "export")
    )
    stored.adopt(str(tmp_path / "export"))
    pending_loads = history.get_unmerged_loads(
        stored, create_ledger_df(spark, SNAPSHOT_CUTS)
    )
    assert (pending_loads, stored.last_id()) == (
        (SNAPSHOT_CUTS[2:], 7) if copies else (SNAPSHOT_CUTS, 0)
    )
    assert stored.crowded_transactions() == (["t"] if copies > 2 else [])


def test_merge_latest_is_idempotent(raw, staged, stored):
    history.rebuild(stored, filter_by_loads(raw, SNAPSHOT_CUTS[:2]))
    for _ in range(2):
        history.merge_latest(stored, raw)
        assert collect_version_counts(stored.read()) == merge_cuts_sequentially(
            staged, SNAPSHOT_CUTS[:2] + SNAPSHOT_CUTS[-1:]
        )


def test_rollback_resets_later_loads_to_pending(spark, raw, staged, stored):
    history.rebuild(stored, raw)
    full_history_df = stored.read()
    last_id = stored.last_id()
    history.roll_back(stored, SNAPSHOT_CUTS[2].at)
    assert collect_version_counts(stored.read()) == merge_cuts_sequentially(
        staged, SNAPSHOT_CUTS[:3]
    )
    history.merge_pending_loads(stored, raw, create_ledger_df(spark, SNAPSHOT_CUTS))
    assert collect_multiset(stored.read().drop("version_id")) == collect_multiset(
        full_history_df.drop("version_id")
    )
    # Retained versions keep their IDs, and the IDs of rolled-back versions are never reused.
    retained_df = full_history_df.where(
        full_history_df.valid_from <= SNAPSHOT_CUTS[2].at
    )
    assert collect_multiset(
        stored.read().where(f"version_id <= {last_id}")
    ) == collect_multiset(retained_df)


def test_version_ids_stay_unique_when_bucket_count_changes(spark, raw, staged, stored):
    for num_cuts, num_partitions in enumerate(["4", "7", "7", "2"], start=1):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            history.merge_pending_loads(
                stored, raw, create_ledger_df(spark, SNAPSHOT_CUTS[:num_cuts])
            )
    ids = [
        version_id
        for (version_id,) in collect_tuples(stored.read().select("version_id"))
    ]
    assert len(set(ids)) == len(ids) and max(ids) == stored.last_id()
    assert collect_version_counts(stored.read()) == merge_cuts_sequentially(
        staged, SNAPSHOT_CUTS[:4]
    )


def test_preview_matches_actual_merge_on_corrupt_history(spark, raw, stored):
    open_versions = [
        (*version[:-1], None)
        for version in collect_tuples(build_history(raw, SNAPSHOT_CUTS[:2]))
    ]
    stored.replace_all(table(spark, open_versions, HISTORY_SCHEMA))
    preview_rows = collect_dicts(preview_merge(stored.open_versions(), raw))
    history.merge_latest(stored, raw)
    merged_rows = collect_dicts(stored.read())
    for count_col, time_col in [
        ("versions_closed", "valid_to"),
        ("versions_added", "valid_from"),
    ]:
        actual_counts = Counter(
            row["transaction_id"]
            for row in merged_rows
            if row[time_col] == SNAPSHOT_CUTS[-1].at
        )
        assert (
            Counter({row["transaction_id"]: row[count_col] for row in preview_rows})
            == actual_counts
        )
    outcomes = {
        (row["outcome"], row["versions_closed"] > 0, row["versions_added"] > 0)
        for row in preview_rows
    }
    assert outcomes == {
        ("new", False, True),
        ("corrected", True, True),
        ("deleted", True, False),
        ("tidied", True, False),
        ("unchanged", False, False),
    }


def test_migration_is_atomic_and_produces_unique_keys(spark, awkward, stored):
    stored.adopt(f"{awkward}/snapshot_transactions.parquet")
    rows_before = collect_multiset(stored.read())
    rules = {"product": normalize_label}
    with failing_commits(lambda path: True), pytest.raises(Stopped):
        history.migrate(stored, rules)
    assert collect_multiset(stored.read()) == rows_before
    history.migrate(stored, rules)
    assert set(collect_multiset(stored.read().select("version_id")).values()) == {1}
    assert set(
        collect_multiset(stored.open_versions().select("transaction_id")).values()
    ) == {1}


def test_compaction_preserves_rows_and_progress_metadata(spark, raw, stored):
    for num_cuts in (2, 4):
        history.merge_pending_loads(
            stored, raw, create_ledger_df(spark, SNAPSHOT_CUTS[:num_cuts])
        )
    before_df = stored.read()
    metadata = stored.stored.notes()
    stored.compact()
    assert (collect_multiset(stored.read()), stored.stored.notes()) == (
        collect_multiset(before_df),
        metadata,
    )
    assert len(stored.read().inputFiles()) < len(before_df.inputFiles())


def test_incremental_audit_trail_matches_labelled_history(spark, raw, tmp_path):
    audit_trail = VersionTable(spark, str(tmp_path), LABELLED_HISTORY_SCHEMA)
    for cuts in (
        SNAPSHOT_CUTS[:1],
        SNAPSHOT_CUTS[:3],
        SNAPSHOT_CUTS[2:3],
        SNAPSHOT_CUTS[3:4],
        SNAPSHOT_CUTS[4:],
    ):
        history.update_audit_trail(audit_trail, filter_by_loads(raw, cuts))
    labelled_df = label_by_transaction(
        build_history(raw, SNAPSHOT_CUTS), create_ledger_df(spark, SNAPSHOT_CUTS)
    )
    assert collect_multiset(
        audit_trail.read().select(*EVENT_COLUMNS)
    ) == collect_multiset(labelled_df.select(*EVENT_COLUMNS))


def test_audit_trail_tracks_ids_with_nulls_duplicates_and_hash_collisions(
    spark, tmp_path
):
    # Synthetic collision: product "~" hashes to the same transaction ID as a null product.
    snapshots = [
        [("C1", None, "1"), ("C1", "~", "2"), (None, None, "3")],
        [("C1", None, "2"), ("C2", None, None), ("C2", None, None)],
        [(" ", None, None)],
        [("C2", "~", None)],
    ]
    rows = [
        (
            index,
            client_id,
            None,
            product,
            amount,
            *[None] * 4,
            cut.filename,
            cut.batch_id,
            cut.at,
        )
        for cut, movements in zip(SNAPSHOT_CUTS[:4], snapshots, strict=True)
        for index, (client_id, product, amount) in enumerate(movements)
    ]
    raw_df = table(spark, rows, RAW_SCHEMA)
    audit_trail = VersionTable(spark, str(tmp_path), LABELLED_HISTORY_SCHEMA)
    for num_cuts in (0, 1, 4):
        history.update_audit_trail(
            audit_trail, filter_by_loads(raw_df, SNAPSHOT_CUTS[:num_cuts])
        )
    columns = (
        "id_cliente",
        "product",
        "amount",
        "event_type",
        "_source_file",
        "_batch_id",
    )
    assert collect_multiset(audit_trail.read().select(*columns, "valid_to")) == {
        ("C1", "~", 2, "new", "file-1", "batch-1", SNAPSHOT_CUTS[3].at): 1,
        ("C1", "~", 2, "deleted", "file-4", "batch-4", None): 1,
        ("C2", None, None, "new", "file-2", "batch-2", None): 1,
    }


def test_audit_trail_does_not_recompute_stored_transaction_ids(spark, raw):
    # Synthetic corrupt audit trail: the transaction ID does not match the row's values.
    row = ("t", "C1", *[None] * 7, "file-0", "batch-0", START, None, False, "new")
    extended_df = extend_labelled_history(
        table(spark, [row], LABELLED_HISTORY_SCHEMA), raw, SNAPSHOT_CUTS[:1]
    )
    events_df = extended_df.where("transaction_id = 't'").select(
        "_batch_id", "event_type"
    )
    assert sorted(collect_tuples(events_df)) == [
        ("batch-0", "new"),
        ("batch-1", "deleted"),
    ]


def test_audit_trail_rejects_out_of_order_cut(spark, raw, tmp_path):
    audit_trail = VersionTable(spark, str(tmp_path), LABELLED_HISTORY_SCHEMA)
    history.update_audit_trail(audit_trail, filter_by_loads(raw, SNAPSHOT_CUTS[1:2]))
    with pytest.raises(SnapshotOutOfOrderError):
        history.update_audit_trail(audit_trail, raw)
