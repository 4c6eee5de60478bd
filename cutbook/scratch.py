"""Helpers that persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cutbook.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cutbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete its contents on exit."""
    location = Location(spark, new_scratch_path(spark, purpose))
    try:
        yield location.path
    finally:
        location.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the DataFrame and collect count or sum metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = materialize(df.observe(observation, *metric_columns))
    return checkpointed, {name: observation.get[name] or 0 for name in metrics}


def write_through(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back, so Spark has accurate size statistics.

    Use this instead of `materialize` in loops. A checkpoint retains its plan's size estimate, and
    each join multiplies the estimates until they grow so large that query planning hangs.
    """
    return _written(df, new_scratch_path(df.sparkSession, "pass"))


def iterate_until_converged(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until convergence, writing each iteration's output and deleting the previous."""
    spark = df.sparkSession
    df = _written(df, path := new_scratch_path(spark, "pass"))
    while not has_converged(df):
        previous_output = Location(spark, path)
        df = _written(step(df), path := new_scratch_path(spark, "pass"))
        previous_output.remove()
    return df


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
