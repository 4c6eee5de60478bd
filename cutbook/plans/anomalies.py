"""Rank movements by how anomalous they are for their client.

Amount, date, fund and merchant each get a surprisal score: roughly the negative log probability of
a value at least as extreme. This puts the scores on a common scale so they can be summed, and a
client who often uses new merchants is not flagged for using another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutbook.operators.joins import lookup_join
from cutbook.operators.ordering import with_row_number
from cutbook.scratch import materialize

# Prior weight of the pooled within-client variance, as a number of the client's own movements.
PRIOR_MOVEMENTS = 5.0
# Log amounts are modeled with a heavy-tailed Student's t distribution.
DEGREES_OF_FREEDOM = 16.0

_DETAIL_COLUMNS = (
    "version_id",
    "id_cliente",
    "movement_date",
    "amount",
    "fund",
    "commercial_name",
)
_CATEGORICAL_FEATURES = ("date", "fund", "merchant")
_FEATURES = ("amount", *_CATEGORICAL_FEATURES)


def score_movement_anomalies(live: DataFrame) -> DataFrame:
    """Return each movement with its four feature scores, total, rank and top-scoring feature."""
    movements = live.select(*_DETAIL_COLUMNS)
    features = (
        movements.withColumn("date", F.trunc("movement_date", "month").cast("string"))
        .withColumnRenamed("commercial_name", "merchant")
        .unpivot(
            ["version_id", "id_cliente"], list(_CATEGORICAL_FEATURES), "trait", "choice"
        )
        .dropna()
    )
    categorical_scores = (
        lookup_join(
            features,
            _score_categorical_features(features),
            ["id_cliente", "trait", "choice"],
        )
        .groupBy("version_id")
        .agg(*[_feature_score(feature) for feature in _CATEGORICAL_FEATURES])
    )
    return _rank_by_total_score(
        _with_amount_score(movements).join(categorical_scores, "version_id", "left")
    )


def _with_amount_score(movements: DataFrame) -> DataFrame:
    """Score how far each log absolute amount deviates from the client's other movements.

    Leave-one-out statistics keep a movement from biasing its own baseline. Zero amounts score null.
    """
    log_amount = F.log(F.nullif(F.abs("amount"), F.lit(0)))
    n = F.col("n")
    mean = F.col("mean")
    sum_squares = F.col("scatter")
    client_stats = movements.groupBy("id_cliente").agg(
        F.count(log_amount).alias("n"),
        F.avg(log_amount).alias("mean"),
        (F.count(log_amount) * F.var_pop(log_amount)).alias("scatter"),
    )
    pooled = client_stats.where(n > 0).agg(
        F.avg(mean), F.try_divide(F.sum(sum_squares), F.sum(n - 1))
    )
    prior_mean, prior_variance = pooled.first()

    # Replace the held-out movement with the average of all client means.
    expected = (n * mean - log_amount + (prior_mean or 0.0)) / n
    row_contribution = n / F.greatest(n - 1, F.lit(1)) * (log_amount - mean) ** 2
    loo_sum_squares = F.greatest(sum_squares - row_contribution, F.lit(0.0))
    prior_sum_squares = PRIOR_MOVEMENTS * (prior_variance or 1.0)
    variance = (
        (loo_sum_squares + prior_sum_squares) / (n - 1 + PRIOR_MOVEMENTS) * (1 + 1 / n)
    )
    distance = (log_amount - expected) ** 2 / (variance * DEGREES_OF_FREEDOM)
    score = F.when(
        log_amount.isNotNull(), (DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(distance)
    )
    return lookup_join(movements, client_stats, ["id_cliente"]).select(
        *movements.columns, score.alias("amount_surprise")
    )


def _feature_score(feature: str) -> Column:
    return F.max(F.when(F.col("trait") == feature, F.col("surprise"))).alias(
        f"{feature}_surprise"
    )


def _score_categorical_features(features: DataFrame) -> DataFrame:
    """Compute a score (`surprise`) per client, feature (`trait`) and value (`choice`).

    The score is the value's rarity for that client, plus its global rarity divided by the number
    of times the client has used it.
    """
    client_counts = materialize(
        features.groupBy("id_cliente", "trait", "choice").agg(
            F.count("*").alias("uses")
        )
    )
    global_counts = client_counts.groupBy("trait", "choice").agg(
        F.sum("uses").alias("uses")
    )
    rarity_scores = lookup_join(
        _with_rarity_score(client_counts, ["id_cliente", "trait"], "own_rarity"),
        _with_rarity_score(global_counts, ["trait"], "common_rarity").drop("uses"),
        ["trait", "choice"],
    )
    score = F.col("own_rarity") + F.col("common_rarity") / F.col("uses")
    return rarity_scores.select(
        "id_cliente", "trait", "choice", score.alias("surprise")
    )


def _with_rarity_score(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the negative log of the share of a group's occurrences with an equal or lower frequency.

    The window has one row per distinct frequency, so at most sqrt(2n) rows for n occurrences.
    """
    histogram = counts.groupBy(*keys, "uses").agg(F.sum("uses").alias("all_uses"))
    window = Window.partitionBy(*keys)
    occurrences = F.sum("all_uses")
    rarity = F.log(occurrences.over(window) / occurrences.over(window.orderBy("uses")))
    return lookup_join(
        counts,
        histogram.select(*keys, "uses", rarity.alias(output_col)),
        [*keys, "uses"],
    )


def _rank_by_total_score(scored: DataFrame) -> DataFrame:
    """Rank movements by total score. Missing values score zero; the quality reports cover them."""
    score_cols = [f"{feature}_surprise" for feature in _FEATURES]
    # Round to six decimals so floating-point summation order cannot break ties.
    rounded_scores = [
        (F.rint(F.zeroifnull(name) * 1e6) / 1e6).alias(name) for name in score_cols
    ]
    top_feature_index = F.array_position(
        F.array(*score_cols), F.greatest(*score_cols)
    ).cast("int")
    total_scores = materialize(
        scored.select(*_DETAIL_COLUMNS, *rounded_scores)
        .withColumn("score", sum(map(F.col, score_cols)))
        .withColumn(
            "main_reason", F.element_at(F.lit(list(_FEATURES)), top_feature_index)
        )
    )
    ranked = with_row_number(
        total_scores, [], [-F.col("score"), "version_id"], "position"
    )
    return ranked.select("position", *total_scores.columns)
