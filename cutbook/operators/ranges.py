"""Bucket rows by a short list of sorted bounds, avoiding a nested-loop range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cutbook.functions.literals import array_literal


def with_bucket_index(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence, data_type: DataType
) -> DataFrame:
    """Add `output_col` with the number of ascending `bounds` <= `value`, or 0 for a null value.

    Runs a binary search that resolves one bit of the index per step, most significant first. Each
    step is a separate projection, because a loop inside one expression would not get codegen.
    """
    bucket_index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        stride = 1 << bit
        midpoints = array_literal(bounds[stride - 1 :: 2 * stride], data_type)
        next_bit = F.when(F.get(midpoints, bucket_index) <= value, 1).otherwise(0)
        df = df.withColumn(output_col, bucket_index * 2 + next_bit)
    return df
