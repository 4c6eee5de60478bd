"""Pivot transaction counts for the heat map: one row per product and one column per fund."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cutbook.functions.literals import array_literal

OTHER_FUND, NO_FUND = "other_fund", "no_fund"

# Maps each pivot column name to its exact fund value, which may be null.
PivotColumnMap = Mapping[str, str | None]


def collect_distinct_funds(df: DataFrame) -> list[str | None]:
    """Collect the distinct funds, sorted nulls last. The driver needs them to name the columns."""
    funds = [row.fund for row in df.select("fund").distinct().collect()]
    return sorted(funds, key=lambda fund: (fund is None, fund))


def build_pivot_column_map(funds: Sequence[str | None]) -> PivotColumnMap:
    """Name each fund's column: `dólar global` gets `dolar_global`, or `dolar_global_2` if taken."""
    column_map = {}
    used_names = {"product", OTHER_FUND, NO_FUND}
    for fund in dict.fromkeys(funds):
        name = NO_FUND
        if fund is not None:
            base_name = _sanitize_column_name(fund)
            candidates = chain(
                [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
            )
            name = next(
                candidate for candidate in candidates if candidate not in used_names
            )
        used_names.add(name)
        column_map[name] = fund
    return column_map


def pivot(counts_df: DataFrame, column_map: PivotColumnMap) -> DataFrame:
    """Sum `transaction_count` by product, with a column per mapped fund and one for all others."""
    funds = array_literal(list(column_map.values()), StringType())
    null_index = list(column_map).index(NO_FUND) + 1 if NO_FUND in column_map else 0
    fund_index = F.coalesce(F.array_position(funds, F.col("fund")), F.lit(null_index))
    by_product = counts_df.withColumn("place", fund_index).groupBy("product")
    wide_df = by_product.pivot("place", [*range(1, len(column_map) + 1), 0]).sum(
        "transaction_count"
    )
    return wide_df.na.fill(0).toDF("product", *column_map, OTHER_FUND)


def pivot_by_fund(live_df: DataFrame, funds: Sequence[str] = ()) -> DataFrame:
    """Pivot transaction counts on the given funds (all by default), sorted by product.

    Funds are matched exactly. Unlisted funds share one column, and null funds another.
    """
    column_map = build_pivot_column_map(
        [*(funds or collect_distinct_funds(live_df)), None]
    )
    wide_df = pivot(live_df.withColumn("transaction_count", F.lit(1)), column_map)
    return wide_df.select(*wide_df.drop(NO_FUND).columns, NO_FUND).orderBy("product")


def unpivot_funds(wide_df: DataFrame, column_map: PivotColumnMap) -> DataFrame:
    """Unpivot a wide table to one row per product and mapped column."""
    counts = F.posexplode(F.array(*column_map).cast("array<bigint>"))
    funds, names = (
        array_literal(list(values), StringType())
        for values in (column_map.values(), column_map)
    )
    return wide_df.select("product", counts.alias("place", "transaction_count")).select(
        "product",
        F.get(funds, "place").alias("fund"),
        F.get(names, "place").alias("column_name"),
        "transaction_count",
    )


def _sanitize_column_name(label: str) -> str:
    decomposed = unicodedata.normalize("NFKD", label)
    unaccented = "".join(c for c in decomposed if not unicodedata.combining(c))
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_") or "fund"
