"""Limit/offset pagination for DataFrames."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutbook.operators.ordering import SortKeys, with_row_number

# Largest offset + limit served by a top-k query, which merges its candidates in a single task.
MAX_SHALLOW_DEPTH = 10_000


def paginate(
    rows: DataFrame, order: SortKeys, limit: int, offset: int = 0
) -> DataFrame:
    """Skip `offset` rows and return up to `limit`, each with its `position` in the whole table."""
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    depth = offset + limit
    if depth <= MAX_SHALLOW_DEPTH:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered = rows.orderBy(*order).limit(depth).withColumn("position", position)
    else:
        numbered = with_row_number(rows, [], order, "position")
    is_on_page = (F.col("position") - offset).between(1, limit)
    return numbered.where(is_on_page).select("position", *rows.columns)
