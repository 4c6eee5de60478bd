"""SparkSession builders for the library. None of these settings affect query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Open versions are stored sorted, so a merge does not need to sort them again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Writes touch few partitions, so use concurrent writers to avoid sorting by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A run generates more classes than the default cache size of 100 and reuses them for each cut.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No code is shipped to executors, so tasks can share the classes compiled during planning.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a cluster session. Master, sizing and checkpoint directory come from spark-submit."""
    builder = SparkSession.builder.appName("cutbook")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local session tuned to use every core, even with small input files."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            **(settings or {}),
        }
    )
