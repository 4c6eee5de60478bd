"""Load each landing file into the raw layer exactly once."""

import logging
import re
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cutbook.plans.conforming import conform_to_raw_schema
from cutbook.plans.cuts import Cut
from cutbook.plans.staging import has_client
from cutbook.sources.landing import Landing
from cutbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps a filename to its timezone-aware load timestamp.
Clock = Callable[[str], datetime]


class LoadResult(NamedTuple):
    """A completed load and whether any of its rows can be staged."""

    cut: Cut
    usable: bool


def wall_clock(filename: str) -> datetime:
    """Return the current UTC time, ignoring the filename."""
    return datetime.now(UTC)


def night_after(filename: str) -> datetime:
    """Return 02:00 UTC on the day after the filename's YYYYMMDD date, for repeatable backfills."""
    date_match = re.search(r"\d{8}", filename)
    if not date_match:
        raise ValueError(f"no YYYYMMDD date in the file name {filename!r}")
    return datetime.strptime(date_match.group(), "%Y%m%d").replace(
        tzinfo=UTC
    ) + timedelta(days=1, hours=2)


def add_lineage_columns(df: DataFrame, load: Cut) -> DataFrame:
    """Add the load's source file, batch id and timestamp as constant lineage columns."""
    lineage = {
        "_source_file": load.filename,
        "_batch_id": load.batch_id,
        "_loaded_at": load.at,
    }
    return df.withColumns({name: F.lit(value) for name, value in lineage.items()})


def load_file(
    landing: Landing, warehouse: Warehouse, filename: str, clock: Clock
) -> LoadResult:
    """Append a file to the raw layer as strings with lineage, then register it in the ledger.

    The ledger entry commits the load. An attempt that fails before then leaves orphaned rows
    under a batch id that no job reads, and the file remains pending.
    """
    load = Cut(clock(filename), str(uuid.uuid4()), filename)
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.count_if(has_client()).alias("usable")
    raw_df = add_lineage_columns(
        conform_to_raw_schema(landing.read(filename)), load
    ).observe(observation, *metrics)
    warehouse.raw.append_load(raw_df, load.batch_id, load.at)

    entry = {
        "filename": filename,
        "batch_id": load.batch_id,
        "processed_at": load.at,
        "row_count": observation.get["rows"],
    }
    warehouse.ledger.replace([*warehouse.ledger.entries(), entry])
    log.info("loaded %s: %d rows", filename, entry["row_count"])
    return LoadResult(load, observation.get["usable"] > 0)


def load_pending(
    landing: Landing, warehouse: Warehouse, clock: Clock = wall_clock
) -> list[Cut]:
    """Load the files not yet registered in the ledger, without merging them."""
    warehouse.create()
    pending_files = landing.pending(warehouse.ledger.read())
    return [
        load_file(landing, warehouse, filename, clock).cut for filename in pending_files
    ]


def unregister_loads(warehouse: Warehouse, after: datetime) -> None:
    """Remove loads after the given timestamp from the ledger, so their files become pending again.

    Their rows remain in the raw layer but are ignored, like those of an incomplete load.
    """
    warehouse.ledger.replace(
        [
            entry
            for entry in warehouse.ledger.entries()
            if entry["processed_at"] <= after
        ]
    )


def unregister_load(warehouse: Warehouse, load: Cut) -> None:
    """Remove a single load from the ledger. See `unregister_loads`."""
    ledger = warehouse.ledger
    ledger.replace(
        [entry for entry in ledger.entries() if entry["filename"] != load.filename]
    )
