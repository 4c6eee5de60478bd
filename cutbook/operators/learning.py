"""Small models fitted by Spark over all rows: k-means and logistic regression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cutbook.functions.literals import array_literal
from cutbook.scratch import materialize

# Feature hashing keeps the model size fixed regardless of the number of products and words.
NUM_HASHED_FEATURES = 1 << 14
# Regularization strength, measured in rows. Shrinks rare categories towards the average.
PRIOR_ROWS = 3.0

Centroids = Sequence[Sequence[float]]


class ConvergenceError(Exception):
    """Raised when a fit does not converge within its iteration limit."""


def nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the 1-based index of the row's nearest centroid. Ties go to the lowest index."""
    distances = F.array(
        *[
            sum(
                (F.col(name) - coord) ** 2
                for name, coord in zip(feature_cols, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def refine_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    tolerance: float = 0.02,
) -> Centroids:
    """Run Lloyd's algorithm until at most a `tolerance` fraction of points would change cluster.

    MLlib's k-means does not accept initial centroids. Supplying them makes the result reproducible
    and never worse than the start. Each iteration is one aggregation that returns a row per
    centroid. Every reassignment lowers the sum of squared distances, so the loop terminates.
    """
    previous_centroids = centroids
    previous_cluster = F.lit(0)
    while True:
        cluster = nearest_centroid(feature_cols, centroids)
        cluster_stats = (
            points.withColumns({"_cluster": cluster, "_earlier": previous_cluster})
            .groupBy("_cluster")
            .agg(
                F.array(*[F.avg(name) for name in feature_cols]).alias("mean"),
                F.count("*").alias("size"),
                F.count_if(F.col("_cluster") != F.col("_earlier")).alias("moved"),
            )
            .collect()
        )
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            return previous_centroids
        means = {row["_cluster"]: row.mean for row in cluster_stats}
        previous_centroids = centroids
        previous_cluster = cluster
        centroids = [
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids, start=1)
        ]


def category_terms(features: Mapping[str, Column]) -> Column:
    """Return an array with one hashed term per feature. Null is treated as its own category."""
    return F.array(*[F.hash(F.lit(name), value) for name, value in features.items()])


def word_terms(text: Column) -> Column:
    """Return an array with one hashed term per distinct word, ignoring digits and symbols."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    return F.transform(F.array_distinct(words), lambda word: F.hash(word))


def fit_probability(
    training_df: DataFrame, terms: Column, label: Column, max_iterations: int = 1000
) -> Column:
    """Fit a logistic regression of a boolean `label` on `terms` and return a probability column.

    Identical rows are aggregated into weighted examples first, so each optimizer iteration reads
    only the distinct combinations. Raises ConvergenceError if the fit reaches `max_iterations`.
    """
    weighted_examples = materialize(
        training_df.groupBy(
            terms.alias("terms"), label.cast("int").alias("label")
        ).count()
    )
    num_rows, num_positives = weighted_examples.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if not num_rows or num_positives in (0, num_rows):
        return F.lit(num_positives / num_rows if num_rows else 0.5)

    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_ROWS / num_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-3,
    ).fit(hasher.transform(weighted_examples))
    if model.summary.totalIterations >= max_iterations:
        raise ConvergenceError(
            f"the fit had not settled after {max_iterations} iterations"
        )

    # HashingTF indexes integers with Spark's own hash function, so scoring needs no feature vectors.
    weights = array_literal(model.coefficients.toArray().tolist(), DoubleType())
    log_odds = F.aggregate(
        terms,
        F.lit(model.intercept),
        lambda acc, term: acc
        + F.get(weights, F.pmod(F.hash(term), NUM_HASHED_FEATURES)),
    )
    return 1 / (1 + F.exp(-log_odds))
