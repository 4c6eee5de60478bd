"""Approximate aggregations and fitted models."""

from pyspark.sql import DataFrame, SparkSession

from cutbook.plans import anomalies, estimates, forecast, predictions, segments
from cutbook.plans.staging import stage
from cutbook.sources import tables


def approx_active_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active clients by month, by product, by both and overall.

    Totals count each client once. Estimates are typically within 1% of the exact count.
    """
    return estimates.estimate_active_clients(tables.read_open_versions(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts by load and type.

    A change of currency or unit in the feed shifts all the quantiles together.
    """
    return estimates.estimate_amount_quantiles(stage(tables.raw(spark, folder)))


def approx_heavy_clients(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find clients with at least `share` of a load's rows and estimate their row counts.

    Clients with over half that share may also appear. Per-client counts are never shuffled.
    """
    return estimates.estimate_heavy_hitters(tables.raw(spark, folder), share)


def approx_cut_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the similarity, from 0 to 1, between each cut and every earlier cut.

    A cut should be most similar to its predecessor. If not, a file was late, truncated or stale.
    """
    return estimates.estimate_cut_overlap(tables.raw(spark, folder))


def predict_missing_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the direction of movements with a null type, which the net flow excludes.

    A holdout set of movements with known types is also scored to evaluate the model.
    """
    return predictions.predict_types(tables.read_open_versions(spark, folder))


def correction_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's correction probability when first seen, and the actual outcome.

    Use the scores to prioritize manual review.
    """
    return predictions.predict_correction_risk(tables.history(spark, folder))


def client_segments(spark: SparkSession, folder: str, count: int = 4) -> DataFrame:
    """Segment clients by movement count, typical amount and inflow share."""
    return segments.segment_clients(tables.read_open_versions(spark, folder), count)


def net_flow_forecast(spark: SparkSession, folder: str, weeks: int = 2) -> DataFrame:
    """Forecast each product's daily net flow over the coming weeks, for liquidity planning.

    The model is a linear trend plus day-of-week effects. It requires two weeks of history.
    """
    return forecast.forecast_net_flow(tables.history(spark, folder), weeks)


def unusual_movement_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all current movements by how anomalous they are for their client.

    The score is the sum of amount, date, fund and merchant components. The largest component is
    reported as the reason.
    """
    return anomalies.score_movement_anomalies(tables.read_open_versions(spark, folder))
