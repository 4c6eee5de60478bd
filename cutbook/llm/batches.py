"""Run numpy code on the Arrow batches of a task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cutbook.llm.arrays import SLICE_BYTES, iter_text_slices


def map_texts(
    text: Column,
    kernel: Callable[[pa.Array], pa.Array],
    returns: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """A column of what `kernel` makes of each text; it gets about `limit` bytes at a time."""

    @F.arrow_udf(returns)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(part) for part in iter_text_slices(texts, limit)]
        )

    return apply_kernel(text.cast("string"))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by an integer column, so that none ends inside a group.

    Each comes with the offsets of its groups. Only a group that spans batches is copied.
    """
    unfinished: list[pa.RecordBatch] = []

    def finished() -> tuple[pa.RecordBatch, np.ndarray]:
        group = pa.concat_batches(unfinished)
        unfinished.clear()
        return group, np.array([0, len(group)])

    for batch in filter(len, batches):
        values = batch[column].to_numpy()
        before = unfinished[0][column][0].as_py() if unfinished else values[0]
        starts = np.flatnonzero(values != np.append(before, values[:-1]))
        unfinished.append(batch[: starts[0]] if len(starts) else batch)
        if len(starts):
            yield finished()
            unfinished.append(batch[starts[-1] :])
        if len(starts) > 1:
            yield batch[starts[0] : starts[-1]], starts - starts[0]
    if unfinished:
        yield finished()
