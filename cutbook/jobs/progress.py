"""Track the snapshots applied to a table. Progress is recorded in the same commit as the data."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from cutbook.plans.cuts import Cut
from cutbook.sources.stored import StoredTable


class SnapshotOutOfOrderError(Exception):
    """Raised when a pending snapshot is older than one that has already been applied."""


def build_progress_metadata(snapshots: Iterable[Cut]) -> dict:
    """Build the table metadata that marks the given snapshots as applied."""
    return {
        "cuts": [
            [snapshot.at.isoformat(), snapshot.batch_id, snapshot.filename]
            for snapshot in sorted(set(snapshots))
        ]
    }


def has_progress(table: StoredTable) -> bool:
    """Return whether the table has progress metadata. New and imported tables have none."""
    return "cuts" in table.notes()


def get_applied_snapshots(table: StoredTable) -> list[Cut]:
    """Return the snapshots applied to the table, oldest first."""
    entries = table.notes().get("cuts", [])
    return [
        Cut(datetime.fromisoformat(timestamp), batch_id, filename)
        for timestamp, batch_id, filename in entries
    ]


def get_pending_snapshots(
    applied: Sequence[Cut], snapshots: Sequence[Cut]
) -> list[Cut]:
    """Filter sorted `snapshots` to the unapplied ones, which must be newer than all applied."""
    applied_batch_ids = {snapshot.batch_id for snapshot in applied}
    pending = [
        snapshot for snapshot in snapshots if snapshot.batch_id not in applied_batch_ids
    ]
    if pending and applied and pending[0] < applied[-1]:
        raise SnapshotOutOfOrderError(
            f"{pending[0].filename} was loaded before {applied[-1].filename}"
        )
    return pending
