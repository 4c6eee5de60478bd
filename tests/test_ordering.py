"""Test that window operators match plain Python with or without slicing, and mitigate skew."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cutbook.operators import ordering, paging
from cutbook.operators.ordering import nulls_last
from cutbook.operators.ranges import with_bucket_index
from tests.support import largest_partition_share, collect_dicts, table, collect_tuples

SCHEMA = "client string, label string, at timestamp, id bigint, amount decimal(18,2)"
ROW_COUNT = 900


@pytest.fixture(params=[10, ROW_COUNT], ids=["sliced", "whole"])
def slice_rows(request, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", request.param)


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one client and a third have a null client."""
    rng = random.Random(3)
    start = datetime(2024, 11, 3, 8, tzinfo=UTC)
    return [
        (
            rng.choice(["omnibus"] * 3 + [None] * 2 + [f"c{rng.randrange(40)}"]),
            rng.choice([None, "", "a", "B", "～", "😀", 'q"\\\n']),
            start
            + timedelta(minutes=30 * rng.randrange(5), microseconds=rng.randrange(2)),
            row_id,
            Decimal(rng.randrange(-999, 999)) / 100,
        )
        for row_id in rng.sample(range(10 * ROW_COUNT), ROW_COUNT)
    ]


def order():
    return [*nulls_last("label"), "at", "id"]


def place(row):
    return (row[1] is None, row[1] or "", row[2], row[3])


def group_sorted_rows_by_client(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), place(row)))
    return [
        list(client_rows) for _, client_rows in groupby(sorted_rows, lambda row: row[0])
    ]


@pytest.mark.usefixtures("slice_rows")
def test_running_totals(spark, rows):
    totals = {"line": F.lit(1), "balance": F.col("amount")}
    result_df = ordering.with_running_totals(
        table(spark, rows, SCHEMA), ["client"], order(), totals
    )
    expected = []
    for client_rows in group_sorted_rows_by_client(rows):
        balances = list(accumulate(row[4] for row in client_rows))
        expected += [
            (row[3], index + 1, balances[index])
            for index, row in enumerate(client_rows)
        ]
    assert sorted(collect_tuples(result_df.select("id", "line", "balance"))) == sorted(
        expected
    )


@pytest.mark.usefixtures("slice_rows")
def test_lag_and_lead(spark, rows):
    result_df = ordering.with_lag_and_lead(
        table(spark, rows, SCHEMA), ["client"], order(), ["id"]
    )
    expected = set()
    for client_rows in group_sorted_rows_by_client(rows):
        ids = [row[3] for row in client_rows]
        expected |= set(zip([None, *ids[:-1]], ids, [*ids[1:], None], strict=True))
    actual_df = result_df.select("previous.id", "id", "next.id").toDF(
        "before", "id", "after"
    )
    assert set(collect_tuples(actual_df)) == expected


@pytest.mark.usefixtures("slice_rows")
def test_global_row_number_returns_sorted_rows(spark, rows):
    result_df = ordering.with_row_number(
        table(spark, rows, SCHEMA), [], order(), "position"
    )
    expected = [
        (row_number, row[3])
        for row_number, row in enumerate(sorted(rows, key=place), start=1)
    ]
    assert collect_tuples(result_df.select("position", "id")) == expected


def test_skewed_group_is_split_across_partitions(spark):
    client = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 999)
    df = spark.range(100_000).withColumn("client", client)
    numbered_df = ordering.with_row_number(df, ["client"], ["id"], "line")
    assert largest_partition_share(numbered_df) < 0.3


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 21])
def test_bucket_index_counts_bounds_at_or_below_value(spark, count):
    bounds = sorted(random.Random(count).choices(range(10), k=count))
    values_df = table(
        spark, [(value,) for value in [None, *range(-1, 11)]], "value bigint"
    )
    bucketed_df = with_bucket_index(
        values_df, "reached", F.col("value"), bounds, LongType()
    )
    for value, bucket_index in collect_tuples(bucketed_df):
        assert bucket_index == sum(
            value is not None and bound <= value for bound in bounds
        )


@pytest.mark.parametrize("shallow_depth", [0, 10_000], ids=["deep", "shallow"])
def test_pagination_has_no_gaps_or_overlaps(spark, monkeypatch, shallow_depth):
    monkeypatch.setattr(paging, "MAX_SHALLOW_DEPTH", shallow_depth)
    df = spark.range(25).select((-F.col("id")).alias("id"))
    pages = [
        collect_dicts(paging.paginate(df, ["id"], 10, offset))
        for offset in (0, 10, 20, 30)
    ]
    assert [len(page) for page in pages] == [10, 10, 5, 0]
    assert sum(pages, []) == [{"position": n + 1, "id": n - 24} for n in range(25)]


def test_pagination_rejects_negative_offset(spark):
    with pytest.raises(ValueError, match="negative"):
        paging.paginate(spark.range(1), ["id"], 10, -1)
