"""Daily pipeline: ingest new landing files, then publish and validate the marts."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from cutbook.jobs import publishing
from cutbook.jobs.checking import MartCheckObserver, check_warehouse
from cutbook.jobs.history import (
    merge_loads_with_truncation_check,
    merge_loads,
    get_unmerged_loads,
)
from cutbook.jobs.loading import Clock, load_file, wall_clock
from cutbook.plans.cuts import Cut, list_usable_loads
from cutbook.sources.landing import Landing
from cutbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily(
    landing: Landing,
    warehouse: Warehouse,
    clock: Clock = wall_clock,
    namespace: str = publishing.NAMESPACE,
    max_missing_percent: float | None = None,
) -> DataFrame:
    """Ingest pending snapshots, publish the marts and return the data quality report.

    The run stops at the first error, and the next run resumes from there. A failed check with
    error severity raises ChecksFailed after the marts have been published.

    If `max_missing_percent` is set, a snapshot that would delete more than that percentage of the
    transactions raises CutTruncated. Either discard it with `maintenance.discard_load`
    or rerun without the threshold.
    """
    warehouse.create()
    pending_files = landing.pending(warehouse.ledger.read())
    if not pending_files:
        log.warning("no new cut files in %s", landing.location.path)
    ingest(landing, warehouse, pending_files, clock, max_missing_percent)
    publishing.publish_staging(warehouse.loaded_rows())
    observer = MartCheckObserver()
    publishing.publish_marts(warehouse, namespace, observer.observe)
    return check_warehouse(warehouse, observer.sound_marts())


def ingest(
    landing: Landing,
    warehouse: Warehouse,
    filenames: Iterable[str],
    clock: Clock,
    max_missing_percent: float | None = None,
) -> None:
    """Merge any loads left unmerged by earlier runs, then load and merge each file in turn."""

    def merge(raw_df: DataFrame, loads: list[Cut], usable_loads: list[Cut]) -> None:
        if max_missing_percent is None:
            merge_loads(warehouse.history, raw_df, loads, usable_loads)
        else:
            merge_loads_with_truncation_check(
                warehouse.history, raw_df, loads, usable_loads, max_missing_percent
            )

    if unmerged_loads := get_unmerged_loads(warehouse.history, warehouse.ledger.read()):
        log.info(
            "catching up on %d loads that an earlier run did not merge",
            len(unmerged_loads),
        )
        all_raw_df = warehouse.all_rows()
        merge(all_raw_df, unmerged_loads, list_usable_loads(all_raw_df, unmerged_loads))
    for filename in filenames:
        load, is_usable = load_file(landing, warehouse, filename, clock)
        merge(
            warehouse.raw.read_load(load.batch_id, load.at),
            [load],
            [load] if is_usable else [],
        )
        log.info("merged %s", filename)
