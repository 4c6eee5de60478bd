"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cutbook.plans import estimates
from cutbook.queries import models, sql
from cutbook.sources import tables
from tests.support import collect_dicts, run_sql, collect_tuples


@pytest.fixture(autouse=True)
def several_bundles_and_blocks(monkeypatch):
    monkeypatch.setattr(estimates, "CUTS_PER_BLOCK", 4)
    monkeypatch.setattr(estimates, "TASKS_PER_BUNDLE", 2)


@pytest.fixture(scope="module", params=["large_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def staged(folder):
    columns = [
        "_batch_id",
        "_loaded_at",
        "transaction_id",
        "row_hash",
        "type",
        "amount",
    ]
    return collect_dicts(
        run_sql(folder, sql.statement("stage_transactions")).select(columns)
    )


def test_active_client_estimates_are_within_tolerance(spark, folder):
    clients_by_group = defaultdict(list)
    dated_df = tables.read_open_versions(spark, folder).dropna(subset="movement_date")
    for client_id, day, product in collect_tuples(
        dated_df.select("id_cliente", "movement_date", "product")
    ):
        month = day.replace(day=1)
        clients_by_group["month_product", month, product].append(client_id)
        clients_by_group["month", month, None].append(client_id)
        clients_by_group["product", None, product].append(client_id)
        clients_by_group["total", None, None].append(client_id)

    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(models.approx_active_clients(spark, folder))
    }
    assert actual == {
        group: (len(client_ids), pytest.approx(len(set(client_ids)), rel=0.05, abs=2))
        for group, client_ids in clients_by_group.items()
    }


def test_estimates_active_clients_beyond_sketch_capacity(spark):
    month = (F.col("id") % 3 + 1).cast("int")
    current_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("id_cliente"),
        F.make_date(F.lit(2025), month, F.lit(1)).alias("movement_date"),
        F.lit("CDT").alias("product"),
    )
    actual = [
        row["client_estimate"]
        for row in collect_dicts(estimates.estimate_active_clients(current_df))
    ]
    assert actual == [pytest.approx(200_000, rel=0.03)] * 8


def test_heavy_hitter_estimates_are_within_tolerance(spark, folder):
    rows = collect_tuples(
        tables.raw(spark, folder).select("_batch_id", F.trim("id_cliente"))
    )
    client_counts = Counter(row for row in rows if row[1])
    batch_sizes = Counter(batch_id for batch_id, _ in client_counts.elements())
    shares = {key: count / batch_sizes[key[0]] for key, count in client_counts.items()}

    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(models.approx_heavy_clients(spark, folder))
    }
    assert {key for key, share in shares.items() if share >= 0.01} <= set(actual)
    for key, (size, estimate) in actual.items():
        assert shares[key] >= 0.005
        assert (size, estimate) == (
            batch_sizes[key[0]],
            pytest.approx(client_counts[key], abs=0.005 * size),
        )


def test_finds_heavy_hitters_beyond_sketch_capacity(spark):
    row_id = F.col("id")
    client_id = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .otherwise(row_id)
        .cast("string")
    )
    raw_df = spark.range(400_000).select(
        F.lit("load").alias("_batch_id"), client_id.alias("id_cliente")
    )
    expected = ("load", "-1", 400_000, pytest.approx(4_000, abs=200))
    assert collect_tuples(estimates.estimate_heavy_hitters(raw_df)) == [expected]
