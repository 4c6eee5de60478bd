"""Monitor the landing directory and ingest each cut into the warehouse as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cutbook.jobs.daily import ingest
from cutbook.jobs.loading import Clock, wall_clock
from cutbook.listings import collect_listing
from cutbook.sources.landing import Landing
from cutbook.sources.warehouse import Warehouse
from cutbook.streaming.runner import file_stream, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_landing(
    landing: Landing,
    warehouse: Warehouse,
    clock: Clock = wall_clock,
    every: str | None = None,
    files_per_batch: int | None = None,
    max_missing_percent: float | None = None,
) -> StreamingQuery:
    """Load and merge new cuts sequentially, producing the same history as the daily job.

    Only paths are streamed, since each cut has its own schema. Spark reports files in order of
    modification time, so a new file also triggers ingestion of pending cuts that sort before it.
    The ledger ensures those are skipped later, as are replayed batches. The checkpoint is stored
    in the warehouse. A cut missing more than `max_missing_percent` of the transactions fails
    the stream.
    """
    warehouse.create()

    def process_batch(files_df: DataFrame, batch_no: int) -> None:
        new_cuts = {row["name"] for row in collect_listing(files_df.distinct())}
        pending_cuts = landing.pending(warehouse.ledger.read())
        while pending_cuts and pending_cuts[-1] not in new_cuts:
            pending_cuts.pop()
        ingest(landing, warehouse, pending_cuts, clock, max_missing_percent)

    relative_path = F.substr("path", F.lit(len(landing.location.uri()) + 2))
    cut_names_df = (
        file_stream(landing.spark, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(f"{landing.location.literal}/{landing.pattern}")
        .select(F.substring_index(relative_path, "/", 1).alias("name"))
    )
    return start(
        cut_names_df, process_batch, (warehouse.location / "checkpoint").path, every
    )
