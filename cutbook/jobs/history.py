"""Maintain the history tables. Each change is one atomic commit, so a failure has no effect."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.jobs.progress import (
    get_applied_snapshots,
    get_pending_snapshots,
    has_progress,
    build_progress_metadata,
)
from cutbook.operators.rows import assign_surrogate_keys
from cutbook.plans.comparisons import count_missing_from_cut
from cutbook.plans.cuts import (
    Cut,
    list_raw_loads,
    list_latest_cuts,
    list_cuts,
    list_ledger_loads,
    filter_by_loads,
    list_usable_loads,
)
from cutbook.plans.events import extend_labelled_history
from cutbook.plans.history import (
    build_history,
    merge_cuts,
    repair_overlaps,
    roll_back_history,
)
from cutbook.plans.migration import Rules, rekey_history
from cutbook.schemas import HISTORY_COLUMNS
from cutbook.scratch import materialize_with_metrics
from cutbook.sources.warehouse import VersionTable


class CutTruncated(Exception):
    """Raised when a snapshot is rejected because it would delete too many transactions."""


def get_unmerged_loads(history: VersionTable, ledger_df: DataFrame) -> list[Cut]:
    """Return the completed loads not yet merged into the history, in load order.

    A history adopted from a legacy system has no progress metadata yet. It is assumed to include
    all loads up to its latest version, and these are recorded along with its table statistics.
    Statistics are recomputed for a rewritten history.
    """
    loads = list_ledger_loads(ledger_df)
    if not has_progress(history.stored):
        latest_timestamp, stats = history.survey()
        merged_loads = [
            load for load in loads if latest_timestamp and load.at <= latest_timestamp
        ]
        history.annotate(build_progress_metadata(merged_loads) | stats)
    elif history.most_versions() is None:
        _, stats = history.survey()
        history.annotate(stats)
    applied_keys = {
        (snapshot.batch_id, snapshot.filename)
        for snapshot in get_applied_snapshots(history.stored)
    }
    return [
        load for load in loads if (load.batch_id, load.filename) not in applied_keys
    ]


def merge_loads(
    history: VersionTable, raw_df: DataFrame, loads: list[Cut], usable_loads: list[Cut]
) -> None:
    """Merge `usable_loads` (those with staged rows) in order and mark all `loads` as applied."""
    if loads:
        _merge_snapshots(
            history,
            raw_df,
            usable_loads,
            build_progress_metadata(get_applied_snapshots(history.stored) + loads),
        )


def merge_loads_with_truncation_check(
    history: VersionTable,
    raw_df: DataFrame,
    loads: list[Cut],
    usable_loads: list[Cut],
    max_missing_percent: float,
) -> None:
    """Merge loads, raising CutTruncated if one is missing too many open transactions.

    That load and all later ones remain unmerged. The check adds one pass over each snapshot.
    """
    for load in loads:
        if load in usable_loads:
            open_count, missing_count = count_missing_from_cut(
                history.open_buckets(), filter_by_loads(raw_df, [load])
            ).first()
            if missing_count * 100 > open_count * max_missing_percent:
                raise CutTruncated(
                    f"{load.filename} lacks {missing_count} of {open_count} open transactions"
                )
        merge_loads(history, raw_df, [load], [load] if load in usable_loads else [])


def merge_pending_loads(
    history: VersionTable, raw_df: DataFrame, ledger_df: DataFrame
) -> None:
    """Merge all pending loads. Rows whose load is not in the ledger are ignored."""
    loads = get_unmerged_loads(history, ledger_df)
    merge_loads(history, raw_df, loads, list_usable_loads(raw_df, loads))


def merge_latest(history: VersionTable, raw_df: DataFrame) -> None:
    """Merge only the latest snapshot into the history, skipping any earlier loads."""
    loads = list_raw_loads(raw_df)
    metadata = _build_progress_if_tracked(
        history, get_applied_snapshots(history.stored) + loads
    )
    _merge_snapshots(history, raw_df, list_latest_cuts(raw_df, loads, 1), metadata)


def rebuild(history: VersionTable, raw_df: DataFrame) -> None:
    """Rebuild the history from all snapshots in `raw_df`. Version ids are never reused."""
    snapshots = list_cuts(raw_df)
    last_id = history.last_id()
    versions_df = build_history(raw_df, snapshots, last_id)
    metadata = build_progress_metadata(snapshots) | {"last_id": last_id}
    if snapshots:
        history.store_merge(
            versions_df, metadata | {"most_versions": len(snapshots)}, rebuilt=True
        )
    else:
        history.replace_all(versions_df, metadata)


def roll_back(history: VersionTable, instant: datetime) -> None:
    """Roll back all merges after `instant`. Their loads become pending again."""
    retained_snapshots = [
        snapshot
        for snapshot in get_applied_snapshots(history.stored)
        if snapshot.at <= instant
    ]
    history.replace_all(
        roll_back_history(history.read(), instant),
        _build_progress_if_tracked(history, retained_snapshots),
    )


def repair(history: VersionTable) -> None:
    """Remove the overlaps and empty validity intervals that a legacy history may contain."""
    history.replace_all(repair_overlaps(history.read()))


def migrate(history: VersionTable, rules: Rules) -> None:
    """Rekey the history under new cleaning rules. Versions can be split, so all get new ids."""
    last_id = history.last_id()
    versions_df = rekey_history(history.read(), rules).withColumn(
        "version_id", F.lit(None).cast("bigint")
    )
    sort_keys = ("old_version_id", "valid_from")
    partitioned_df = versions_df.repartition(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with_ids_df = assign_surrogate_keys(partitioned_df, "version_id", last_id).select(
        *HISTORY_COLUMNS
    )
    with_ids_df, metrics = materialize_with_metrics(
        with_ids_df, {"last_id": F.max("version_id")}
    )
    history.replace_all(with_ids_df, {"last_id": max(last_id, metrics["last_id"])})


def update_audit_trail(audit_trail: VersionTable, raw_df: DataFrame) -> None:
    """Add events from pending snapshots to the labelled history. Earlier snapshots are not read."""
    applied_snapshots = get_applied_snapshots(audit_trail.stored)
    unprocessed_df = raw_df.where(
        ~raw_df["_batch_id"].isin([snapshot.batch_id for snapshot in applied_snapshots])
    )
    if snapshots := get_pending_snapshots(applied_snapshots, list_cuts(unprocessed_df)):
        audit_trail.replace_open(
            extend_labelled_history(audit_trail.open_versions(), raw_df, snapshots),
            build_progress_metadata(applied_snapshots + snapshots),
        )


def _merge_snapshots(
    history: VersionTable, raw_df: DataFrame, snapshots: Sequence[Cut], metadata: dict
) -> None:
    if not snapshots:
        history.annotate(metadata)
        return
    last_id = history.last_id()
    if history.stored.folders():
        crowded_transactions = history.crowded_transactions()
        versions_df = merge_cuts(
            history.open_buckets(), raw_df, snapshots, last_id, crowded_transactions
        )
    else:
        crowded_transactions = []
        versions_df = build_history(raw_df, snapshots, last_id)
    if history.most_versions() is not None:
        # Each snapshot adds at most one version per transaction.
        metadata = metadata | {
            "most_versions": history.most_versions() + len(snapshots)
        }
    history.store_merge(
        versions_df, metadata | {"last_id": last_id}, crowded_transactions
    )


def _build_progress_if_tracked(history: VersionTable, snapshots: Sequence[Cut]) -> dict:
    """Build progress metadata, or return an empty dict if the history does not track progress yet.

    Initializing progress for a legacy history requires the ledger; see `merge_pending_loads`.
    """
    return build_progress_metadata(snapshots) if has_progress(history.stored) else {}
