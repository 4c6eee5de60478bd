"""Warehouse-wide maintenance operations that keep tables consistent with each other."""

from datetime import datetime

from cutbook.jobs import history
from cutbook.jobs.archiving import import_raw
from cutbook.jobs.loading import unregister_load, unregister_loads
from cutbook.jobs.progress import get_applied_snapshots, has_progress
from cutbook.jobs.publishing import publish_marts
from cutbook.plans.cuts import filter_by_loads
from cutbook.plans.migration import Rules
from cutbook.sources import tables
from cutbook.sources.files import Location
from cutbook.sources.warehouse import Warehouse


class NotApplicable(Exception):
    """Raised when an operation does not apply to the target tables. No changes have been made."""


def adopt(warehouse: Warehouse, export_path: str) -> None:
    """Bootstrap a warehouse from an export. Its history is read in place and must not be moved."""
    if missing_columns := tables.find_missing_columns(warehouse.spark, export_path):
        raise NotApplicable(f"the export lacks {', '.join(missing_columns)}")
    raw_df = tables.raw(warehouse.spark, export_path)
    warehouse.create()
    # As with any load, write the rows before registering them in the ledger.
    import_raw(warehouse, raw_df)
    tables.bootstrap_from_export(warehouse, export_path)


def discard_load(warehouse: Warehouse, filename: str) -> None:
    """Unregister a file's unmerged load so that the file can be redelivered."""
    unmerged_loads = history.get_unmerged_loads(
        warehouse.history, warehouse.ledger.read()
    )
    load = next((load for load in unmerged_loads if load.filename == filename), None)
    if load is None:
        raise NotApplicable(f"no load of {filename} is waiting to be merged")
    unregister_load(warehouse, load)


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild the history and marts from the raw and archived data."""
    history.rebuild(warehouse.history, warehouse.loaded_rows(with_archive=True))
    publish_marts(warehouse)


def roll_back(
    warehouse: Warehouse, timestamp: datetime, unregister: bool = False
) -> None:
    """Roll back the history, audit trail and marts to a timestamp.

    The next run merges the later loads again or, with `unregister`, reloads their source files.
    """
    if has_progress(warehouse.trail.stored):
        history.roll_back(warehouse.trail, timestamp)
    history.roll_back(warehouse.history, timestamp)
    if unregister:
        unregister_loads(warehouse, timestamp)
    publish_marts(warehouse)


def repair(warehouse: Warehouse) -> None:
    """Fix overlapping and empty versions in the history, then republish the marts."""
    history.repair(warehouse.history)
    publish_marts(warehouse)


def migrate(warehouse: Warehouse, rules: Rules) -> None:
    """Migrate the history to new cleaning rules for key columns, then republish the marts.

    Run this after applying the same change to staging and before the next pipeline run.
    """
    history.migrate(warehouse.history, rules)
    publish_marts(warehouse)


def update_trail(warehouse: Warehouse) -> None:
    """Add events from newly merged loads to the audit trail, excluding rejected snapshots."""
    applied_snapshots = get_applied_snapshots(warehouse.history.stored)
    history.update_audit_trail(
        warehouse.trail, filter_by_loads(warehouse.all_rows(), applied_snapshots)
    )


def compact(warehouse: Warehouse) -> None:
    """Compact the small files that hold closed versions."""
    for table in (warehouse.history, warehouse.trail):
        table.compact()


def unused_folders(warehouse: Warehouse) -> list[Location]:
    """List folders left by superseded or failed writes in any table, and by archived loads."""
    raw = warehouse.raw
    marts = map(warehouse.mart, warehouse.marts.names())
    layers = (
        raw.imported,
        warehouse.archive,
        warehouse.ledger,
        warehouse.history,
        warehouse.trail,
    )
    stored_tables = [*(layer.stored for layer in layers), warehouse.suspects, *marts]
    return [
        path for table in stored_tables for path in table.unused_folders()
    ] + raw.archived_folders()
