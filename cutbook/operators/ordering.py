"""Skew-tolerant row numbers, running totals and lag/lead for groups of any size.

A window processes each group in one task, which stalls on an omnibus account or a whole table.
These operators sample their input, range-partition each oversized group into slices and run the
window per slice. Values that cross slice boundaries come from a summary with one row per slice.
The sample only affects partitioning; the result is exact.

The input is scanned more than once, so materialize it if it is expensive to compute. `order` is
ascending with nulls first, and must be unique within a group.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from cutbook.operators.joins import lookup_join
from cutbook.operators.ranges import with_bucket_index
from cutbook.operators.skew import get_shuffle_partition_count

# A group of up to this many rows is not worth splitting.
MIN_SLICE_ROWS = 5_000
SLICES_PER_TASK = 2
SAMPLES_PER_SLICE = 20
# Caps the size of the sample and the broadcast summary, regardless of input size.
MAX_SLICES = 20_000

_SLICE_COLUMN = "_slice"

SortKeys = Sequence[Column | str]


def nulls_last(*names: str) -> list[Column]:
    """Return sort keys that order the given columns with nulls last."""
    return [key for name in names for key in (F.col(name).isNull(), F.col(name))]


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    name: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group.

    Without keys the whole table is one group, and the result is globally sorted as by `orderBy`.
    Pass `row_count`, if known, to avoid counting the input.
    """
    return with_running_totals(rows, keys, order, {name: F.lit(1)}, row_count)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    totals: Mapping[str, Column],
    row_count: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum per group for each of `totals`. Values must be non-null."""

    def build_running_sums(partition: WindowSpec) -> dict[str, Column]:
        window = partition.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {name: F.sum(value).over(window) for name, value in totals.items()}

    slices = _split_large_groups(rows, keys, order, row_count)
    if slices is None:
        return rows.withColumns(build_running_sums(Window.partitionBy(*keys)))

    preceding_slices = slices.in_order().rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *[F.sum(name).over(preceding_slices).alias(name) for name in totals]
    )
    summary = (
        slices.of_split_groups()
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(*slices.keys, offsets.alias("_earlier"))
    )
    return (
        slices.extended(build_running_sums(slices.each()), summary)
        .withColumns(
            {name: F.col(name) + F.zeroifnull(f"_earlier.{name}") for name in totals}
        )
        .drop("_earlier")
    )


def with_lag_and_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    columns: Sequence[str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of `columns`, null at group edges.

    If `largest_group` is given and small enough, the input is scanned only once.
    """
    values = F.struct(*columns)
    sort_key = F.struct(*order)

    def build_lag_and_lead(partition: WindowSpec) -> dict[str, Column]:
        window = partition.orderBy(*order)
        return {
            "previous": F.lag(values).over(window),
            "next": F.lead(values).over(window),
        }

    slices = _split_large_groups(rows, keys, order, largest_group=largest_group)
    if slices is None:
        return rows.withColumns(build_lag_and_lead(Window.partitionBy(*keys)))

    summary = (
        slices.of_split_groups()
        .agg(
            F.min_by(values, sort_key).alias("_first"),
            F.max_by(values, sort_key).alias("_last"),
        )
        .select(
            *slices.keys,
            F.lag("_last").over(slices.in_order()).alias("_previous"),
            F.lead("_first").over(slices.in_order()).alias("_next"),
        )
    )
    return (
        slices.extended(build_lag_and_lead(slices.each()), summary)
        .withColumns(
            {side: F.coalesce(side, f"_{side}") for side in ("previous", "next")}
        )
        .drop("_previous", "_next")
    )


@dataclass(frozen=True)
class _SlicedRows:
    """Rows tagged with a slice ID. A group that is not split is a single slice."""

    rows: DataFrame
    group: Sequence[str]
    is_split: Column
    partitions: int

    @property
    def keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.group, _SLICE_COLUMN]

    def each(self) -> WindowSpec:
        """Return a window partitioned by group and slice."""
        return Window.partitionBy(*self.keys)

    def in_order(self) -> WindowSpec:
        """Return a window over each group's summary rows, ordered by slice."""
        return Window.partitionBy(*self.group).orderBy(_SLICE_COLUMN)

    def of_split_groups(self) -> GroupedData:
        """Group the rows of split groups by slice; only these slices need a summary row."""
        return self.rows.where(self.is_split).groupBy(*self.keys)

    def extended(
        self, window_columns: Mapping[str, Column], summary: DataFrame
    ) -> DataFrame:
        """Add the per-slice window columns and join each row to its slice summary."""
        # Hash partitioning would distribute so few slices unevenly across tasks.
        rows = self.rows.repartitionById(self.partitions, _SLICE_COLUMN).withColumns(
            window_columns
        )
        return lookup_join(rows, F.broadcast(summary), self.keys).drop(_SLICE_COLUMN)


def _split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortKeys,
    row_count: int | None = None,
    largest_group: int | None = None,
) -> _SlicedRows | None:
    """Split groups that exceed the target slice size, or return None if there are none.

    The bounds are embedded as literals, so slice assignment is deterministic across task retries.
    """
    if largest_group is not None and largest_group <= MIN_SLICE_ROWS:
        return None
    num_tasks = get_shuffle_partition_count(rows)
    row_count = row_count or rows.count()
    rows_per_slice = max(
        MIN_SLICE_ROWS, row_count / min(MAX_SLICES, SLICES_PER_TASK * num_tasks)
    )
    if row_count <= rows_per_slice:
        return None

    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    fields = [f"field_{index}" for index in range(len(keys) + len(order))]
    sample = (
        rows.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)
        .select(group_hash, *keys, *order)
        .toDF("group", *fields)
    )
    bounds = _compute_slice_bounds(sample, fields)
    if not bounds:
        return None

    key_type = sample.drop("group").schema.toNullable()
    is_split = group_hash.isin(sorted({bound["group"] for bound in bounds}))
    range_key = F.struct(*keys, *order).cast(key_type)
    bucketed = with_bucket_index(
        rows, _SLICE_COLUMN, range_key, bounds, key_type
    ).withColumn(
        _SLICE_COLUMN,
        F.when(is_split, F.col(_SLICE_COLUMN)).otherwise(F.hash(group_hash)),
    )
    num_partitions = max(len(bounds) + 1, math.ceil(row_count / rows_per_slice))
    return _SlicedRows(bucketed, keys, is_split, num_partitions)


def _compute_slice_bounds(sample: DataFrame, fields: Sequence[str]) -> list[dict]:
    """Return the sampled keys that start a new slice, in sort order. Small groups have none."""
    sort_order = [(name, "ascending") for name in fields]
    points = sample.toArrow().sort_by(sort_order, null_placement="at_start").to_pylist()
    return [
        point
        for _, group_points in groupby(points, itemgetter("group"))
        for point in list(group_points)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]
