"""Test models against holdout data or a reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import UTC, date, timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutbook.operators.learning import (
    ConvergenceError,
    fit_probability,
    refine_centroids,
)
from cutbook.plans import anomalies, predictions, segments
from cutbook.queries import models
from cutbook.sources import tables
from tests.support import collect_dicts, table, collect_tuples

SIGN_BY_TYPE = {"entrada": 1, "salida": -1}


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def held_out(version: dict) -> bool:
    return version["transaction_id"][0] in "012"


def get_first_description_word(version: dict) -> str | None:
    return version["description"] and version["description"].lower().split(" ")[0]


@pytest.mark.parametrize("export", ["sample", "large_sample"])
def test_type_prediction_accuracy_meets_first_word_baseline(spark, request, export):
    folder = request.getfixturevalue(export)
    labelled = [
        row
        for row in collect_dicts(tables.read_open_versions(spark, folder))
        if row["type"] in SIGN_BY_TYPE
    ]
    votes = Counter()
    for row in labelled:
        votes[get_first_description_word(row)] += (
            0 if held_out(row) else SIGN_BY_TYPE[row["type"]]
        )
    holdout = [row for row in labelled if held_out(row)]
    baseline = fmean(
        (votes[get_first_description_word(row)] < 0) == (row["type"] == "salida")
        for row in holdout
    )

    scored = collect_dicts(
        models.predict_missing_type(spark, folder).where("role = 'test'")
    )
    assert len(scored) == len(holdout)
    assert (
        fmean(row["predicted_type"] == row["type"] for row in scored) >= baseline - 0.03
    )


def test_type_prediction_handles_edge_cases_without_label_leakage(spark, awkward):
    current_df = tables.read_open_versions(spark, awkward)
    scored = collect_dicts(predictions.predict_types(current_df))
    assert {row["version_id"]: row["role"] for row in scored} == {
        row["version_id"]: "test" if row["type"] in SIGN_BY_TYPE else "unknown"
        for row in collect_dicts(current_df)
        if held_out(row) or row["type"] not in SIGN_BY_TYPE
    }
    assert all(0 <= row["p_entrada"] <= 1 for row in scored)

    in_holdout = F.col("transaction_id").rlike("^[012]")
    relabelled_df = current_df.withColumn(
        "type", F.when(in_holdout, "salida").otherwise(F.col("type"))
    )
    rescored_df = predictions.predict_types(relabelled_df).select(
        "version_id", "p_entrada"
    )
    probabilities = {row["version_id"]: row["p_entrada"] for row in scored}
    assert dict(collect_tuples(rescored_df)) == pytest.approx(probabilities)


@pytest.mark.parametrize(
    ("kept", "chance"), [("type IS NULL", 0.5), ("type <> 'entrada'", 0.0)]
)
def test_type_prediction_handles_fewer_than_two_classes(spark, awkward, kept, chance):
    scored_df = predictions.predict_types(
        tables.read_open_versions(spark, awkward).where(kept)
    )
    assert set(collect_tuples(scored_df.select("p_entrada"))) == {(chance,)}


@pytest.mark.parametrize("export", ["sample", "large_sample", "awkward"])
def test_correction_risk_meets_missing_amount_baseline(spark, request, export):
    folder = request.getfixturevalue(export)
    versions = collect_dicts(
        tables.history(spark, folder).orderBy("valid_from", "version_id")
    )
    first_versions, corrected = {}, defaultdict(bool)
    for version in versions:
        first = first_versions.setdefault(version["transaction_id"], version)
        corrected[version["transaction_id"]] |= version["row_hash"] != first["row_hash"]

    scored = {
        row[0]: row[1:] for row in collect_tuples(models.correction_risk(spark, folder))
    }
    assert {key: row[:2] for key, row in scored.items()} == {
        key: ("test" if held_out(first) else "train", corrected[key])
        for key, first in first_versions.items()
    }
    assert all(0 <= risk <= 1 for *_, risk in scored.values())

    train_labels, holdout = defaultdict(list), {}
    for key, first in first_versions.items():
        if held_out(first):
            holdout[key] = first["amount"] is None
        else:
            train_labels[first["amount"] is None].append(corrected[key])
    if len(holdout) >= 400:
        rates = {
            amount_is_null: fmean(labels)
            for amount_is_null, labels in train_labels.items()
        }
        baseline = fmean((rates[holdout[key]] - corrected[key]) ** 2 for key in holdout)
        assert (
            fmean((scored[key][2] - corrected[key]) ** 2 for key in holdout)
            <= 1.01 * baseline
        )


def test_segments_converge_with_inertia_no_worse_than_quartiles(spark, folder):
    movements_by_client = defaultdict(list)
    for row in collect_dicts(tables.read_open_versions(spark, folder)):
        movements_by_client[row["id_cliente"]].append(row)
    clients = sorted(collect_tuples(models.client_segments(spark, folder)))
    assert [client[0] for client in clients] == sorted(movements_by_client)
    for client, *features, _ in clients:
        rows = movements_by_client[client]
        abs_amounts = [abs(row["amount"]) for row in rows if row["amount"] is not None]
        inflow_share = fmean(row["type"] == "entrada" for row in rows)
        expected = [
            np.log1p(len(rows)),
            np.log1p(fmean(abs_amounts or [0])),
            inflow_share,
        ]
        assert features == pytest.approx(expected)

    points = np.array([client[1:4] for client in clients])
    points, labels = points / points.std(axis=0), np.array(
        [client[4] for client in clients]
    )
    clusters = [points[labels == segment] for segment in (1, 2, 3, 4)]
    distances = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert np.mean(distances.argmin(axis=0) + 1 == labels) >= 0.95

    def compute_inertia(groups):
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    for feature in points.T:
        quartiles = np.array_split(points[feature.argsort(kind="stable")], 4)
        assert compute_inertia(clusters) <= compute_inertia(quartiles) + 1e-9


@pytest.mark.parametrize("clients", [[], ["A"], ["A", "B"]])
def test_fewer_clients_than_segments(spark, awkward, clients):
    current_df = tables.read_open_versions(spark, awkward).where(
        F.col("id_cliente").isin(clients)
    )
    actual = collect_tuples(segments.segment_clients(current_df).select("segment"))
    assert sorted(actual) == [(index + 1,) for index in range(len(clients))]


def test_forecast_matches_least_squares_fit(spark, folder):
    versions = collect_dicts(tables.history(spark, folder))
    as_of_date = max(row["valid_from"] for row in versions).astimezone(UTC).date()
    flows = defaultdict(Counter)
    for row in versions:
        if (
            row["valid_to"] is None
            and row["movement_date"]
            and row["movement_date"] < as_of_date
        ):
            signed_amount = SIGN_BY_TYPE.get(row["type"], 0) * (row["amount"] or 0)
            flows[row["product"]][
                (row["movement_date"] - as_of_date).days
            ] += signed_amount

    def build_design_matrix(days):
        return np.column_stack([days, np.eye(7)[days % 7]])

    expected = {}
    for product, flow in flows.items():
        train_days = np.arange(min(flow), 0)
        if len(train_days) >= 14:
            series = np.array([float(flow[day]) for day in train_days])
            forecast = (
                build_design_matrix(np.arange(14))
                @ np.linalg.lstsq(build_design_matrix(train_days), series)[0]
            )
            for day, value in enumerate(forecast):
                approx_value = pytest.approx(value, abs=1e-10 * np.abs(series).max())
                expected[product, as_of_date + timedelta(days=day)] = (
                    approx_value,
                    len(train_days),
                )
    actual = collect_tuples(models.net_flow_forecast(spark, folder))
    assert expected and {row[:2]: row[2:] for row in actual} == expected


def test_anomaly_scores_use_per_client_baselines(spark):
    """Each injected anomaly has one feature value that is typical of the other half of the clients."""
    rng = random.Random(4)

    def make_typical_movement(client: int) -> dict:
        is_large = client % 2
        return {
            "date": date(2020 + 4 * is_large, 1, 1) + timedelta(days=rng.randrange(60)),
            "amount": Decimal(rng.randrange(90, 110) * 10_000**is_large),
            "fund": f"fund {is_large}",
            "merchant": f"shop {is_large}",
        }

    movements = [
        (client, make_typical_movement(client))
        for client in range(20)
        for _ in range(60)
    ]
    expected_reasons = {}
    for client, feature in enumerate(make_typical_movement(0)):
        expected_reasons[len(movements)] = feature
        movements.append(
            (
                client,
                make_typical_movement(client)
                | {feature: make_typical_movement(client + 1)[feature]},
            )
        )
    current_df = table(
        spark,
        [
            (n, f"C{client}", *features.values())
            for n, (client, features) in enumerate(movements)
        ],
        "version_id bigint, id_cliente string, movement_date date, amount decimal(18,2), "
        "fund string, commercial_name string",
    )
    top_df = anomalies.score_movement_anomalies(current_df).where(
        F.col("position") <= len(expected_reasons)
    )
    assert (
        dict(collect_tuples(top_df.select("version_id", "main_reason")))
        == expected_reasons
    )


def test_most_injected_unit_and_year_errors_rank_in_top_two_percent(
    spark, large_sample
):
    current_df = tables.read_open_versions(spark, large_sample).where(
        "amount <> 0 AND movement_date IS NOT NULL"
    )
    bucket = F.col("version_id") % 1000
    corrupted_columns = {
        "amount": F.col("amount") * F.when(bucket == 0, 1000).otherwise(1),
        "movement_date": F.add_months(
            "movement_date", F.when(bucket == 1, 24).otherwise(0)
        ),
    }
    ranked_df = anomalies.score_movement_anomalies(
        current_df.withColumns(corrupted_columns)
    ).where(bucket < 2)
    medians = collect_tuples(ranked_df.groupBy(bucket).agg(F.median("position")))
    assert len(medians) == 2 and all(
        median < 0.02 * current_df.count() for _, median in medians
    )


def test_every_current_movement_has_finite_score_and_rank(spark, folder):
    ranked = collect_dicts(models.unusual_movement_scores(spark, folder))
    current_ids = [
        row["version_id"]
        for row in collect_dicts(tables.read_open_versions(spark, folder))
    ]
    assert sorted(row["version_id"] for row in ranked) == sorted(current_ids)
    assert [row["position"] for row in ranked] == list(range(1, len(ranked) + 1))
    scores = [row["score"] for row in ranked]
    assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_fit_raises_convergence_error_at_max_iterations(spark):
    df, id_col = spark.range(200), F.col("id")
    with pytest.raises(ConvergenceError):
        fit_probability(
            df, F.array(F.hash(id_col % 7)), id_col % 7 < 2, max_iterations=2
        )


def test_centroids_are_refined_until_convergence(spark):
    points_df = spark.range(100).select(F.col("id").cast("double").alias("x"))
    (low,), (high,) = refine_centroids(points_df, ["x"], [[0.0], [1.0]], tolerance=0)
    low_cluster = [x for x in range(100) if abs(x - low) <= abs(x - high)]
    assert abs(fmean(low_cluster) - low) <= 0.5 and 48 <= len(low_cluster) <= 51
