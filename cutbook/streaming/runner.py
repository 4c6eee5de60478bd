"""Open file streams and run a handler on each of their micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from cutbook.schemas import RAW_SCHEMA
from cutbook.sources.files import Location
from cutbook.sources.stored import StoredTable

# By default Spark ignores new files over a week older than the latest one, such as a restored cut.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of modification time."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def raw_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from a flat directory of Parquet files or from a single file."""
    source = Location(spark, path)
    # The file source only accepts a single file when its path is a glob pattern.
    pattern = source.literal if source.is_folder() else f"{source.literal}{{}}"
    return file_stream(spark, files_per_batch).schema(RAW_SCHEMA).parquet(pattern)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its number to `batch_handler`.

    The last micro-batch may be replayed. If `every` is a trigger interval such as "5 minutes", the
    query keeps running; otherwise it processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


class StreamingTable(ABC):
    """A persisted table updated from a stream of raw rows and readable while the stream runs.

    The table and the checkpoint share a directory, so a job restarted on the same path resumes
    where it stopped.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, f"{path}/table", self.schema)
        self.checkpoint = f"{path}/checkpoint"

    def follow(self, raw_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the stream. `every` is the trigger interval; see `start`."""
        return start(raw_df, self.take_in, self.checkpoint, every)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch, even if another process wrote it."""
        return self.table.reopened().read()

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""
