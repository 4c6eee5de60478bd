"""Shared classifier utilities: bounded training samples, an optimizer and prediction columns."""

from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.llm.corpus import text_or_empty

THRESHOLD = 0.5

# Per-row overhead added to the text size, so empty texts also count towards the byte limit.
_ROW_BYTES = 64


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> DataFrame:
    """Sample whole texts with 0/1 labels, up to `max_documents` ids and `max_bytes` of text.

    Returns the columns `draw`, `label` and `text`. Documents are selected in order of their hashed
    id, so the sample does not depend on partitioning or row order. Null ids and null labels are
    ignored, and an id with conflicting labels is labelled 1. Documents larger than a tenth of
    `max_bytes` are skipped. Only ids and sizes are shuffled, not the texts.
    """
    doc_labels = labels.where(F.col(label_col).isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((F.col(label_col).cast("int") != 0).cast("int")).alias("label")
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.sum(F.octet_length(text_or_empty()) + _ROW_BYTES).alias("n")
    )
    candidates = doc_sizes.where(F.col("n") <= max_bytes // 10).join(
        doc_labels, "doc_id"
    )
    candidates = candidates.withColumn("draw", F.xxhash64("doc_id"))
    sample = candidates.orderBy("draw").limit(max_documents).toArrow()
    num_within_limit = sum(
        total <= max_bytes for total in accumulate(sample["n"].to_pylist())
    )
    sample_df = docs.sparkSession.createDataFrame(
        sample[:num_within_limit], candidates.schema
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sample_df), "doc_id").select("draw", "label", "text")


def with_prediction(docs: DataFrame, score: Column) -> DataFrame:
    """Add `score` and `predicted` columns, where `predicted` is 1 if the score is at least 0.5."""
    scored_df = docs.drop("score", "predicted").withColumn("score", score)
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the given arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self.weights = weights
        self.means = {name: np.zeros_like(array) for name, array in weights.items()}
        self.squares = {name: np.zeros_like(array) for name, array in weights.items()}
        self.steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        learning_rate *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            weight = self.weights[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
