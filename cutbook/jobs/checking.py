"""Data quality checks executed at the end of every run."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cutbook.jobs.progress import get_applied_snapshots, build_progress_metadata
from cutbook.operators.checks import is_suspect
from cutbook.plans import quality
from cutbook.plans.cuts import Cut, list_ledger_loads, filter_by_loads
from cutbook.schemas import CURRENT_MART, LABELLED_HISTORY_MART
from cutbook.sources.warehouse import Warehouse, is_in_loads


class MartCheckObserver:
    """Evaluates data quality conditions on the marts as they are written during a single run."""

    def __init__(self):
        self._written: dict[str, Observation] = {}

    def observe(self, name: str, df: DataFrame) -> DataFrame:
        """Attach an observation to the current or history mart to count suspect rows on write."""
        checks_by_mart = {
            CURRENT_MART: quality.current_checks(),
            LABELLED_HISTORY_MART: quality.history_checks(),
        }
        suspect_count = F.count_if(is_suspect(checks_by_mart[name])).alias("suspects")
        self._written[name] = Observation()
        return df.observe(self._written[name], suspect_count)

    def sound_marts(self) -> set[str]:
        """Return the names of marts with no suspect rows. Their writes must have completed."""
        return {
            name
            for name, observation in self._written.items()
            if observation.get["suspects"] == 0
        }


def check_warehouse(
    warehouse: Warehouse, validated_marts: Collection[str] = ()
) -> DataFrame:
    """Validate staging and the published marts, raising ChecksFailed on error-level failures.

    Staging covers all raw loads, but loads are immutable. Each is therefore staged only once,
    and the checks run against its stored suspect rows. Marts in `validated_marts` are known to
    have no suspect rows and are not rescanned.
    """

    def get_rows_to_check(name: str) -> DataFrame:
        mart_df = warehouse.mart(name).read()
        return mart_df.limit(0) if name in validated_marts else mart_df

    loads = list_ledger_loads(warehouse.ledger.read())
    _record_suspect_rows(warehouse, loads)
    not_archived = ~is_in_loads(warehouse.archive.loads())
    return quality.check_layers(
        filter_by_loads(warehouse.suspects.read(), loads).where(not_archived),
        get_rows_to_check(CURRENT_MART),
        get_rows_to_check(LABELLED_HISTORY_MART),
    )


def _record_suspect_rows(warehouse: Warehouse, loads: list[Cut]) -> None:
    """Store suspect rows from new loads, or from all loads if the check conditions have changed."""
    table = warehouse.suspects
    conditions = [str(check.suspect) for check in quality.staging_checks()]
    checked_loads = (
        get_applied_snapshots(table)
        if table.notes().get("checks") == conditions
        else []
    )
    if pending_loads := sorted(set(loads) - set(checked_loads)):
        suspect_df = quality.get_staged_check_candidates(
            filter_by_loads(warehouse.raw.read(), pending_loads)
        )
        write = table.append if checked_loads else table.replace
        write(
            suspect_df.select(*table.read().columns),
            build_progress_metadata(loads) | {"checks": conditions},
        )
