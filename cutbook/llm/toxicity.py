"""A bag-of-subwords toxicity classifier (Joulin et al., 2016; Bojanowski et al., 2017).

A word's embedding is the mean of the embeddings of its subwords: the word itself and its character
n-grams. A text's embedding is the mean of its word embeddings, and a linear softmax layer
classifies it. The embeddings and the layer are trained jointly. An unseen misspelling shares most
n-grams with the correct spelling, so it gets a similar embedding.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.llm.arrays import (
    RaggedArray,
    to_code_points,
    factorize,
    is_letter,
    sizes_to_offsets,
    concat_ranges,
    sigmoid,
    iter_text_slices,
    split_words,
    iter_slice_bounds,
    map_code_points,
)
from cutbook.llm.batches import map_texts
from cutbook.llm.training import (
    THRESHOLD,
    Adam,
    sample_labelled_documents,
    with_prediction,
)

SHORTEST_GRAM, LONGEST_GRAM = 3, 6

_BUCKET_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DIMENSIONS = 8
# Each text's mean is smoothed with this many zero vectors, so short texts are only weak evidence.
_BLANK_WORDS = 24
# Penalty on the embedding norm, which keeps most embeddings at zero.
_SPARSITY = 5e-6
_LEARNING_RATE = 0.3
# Number of embeddings updated per block, sized to fit the CPU cache.
_STEP_ROWS = 1 << 12


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, parts: list[_SparseMatrix]) -> _SparseMatrix:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))

    def transposed(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values)

    def times(self, vector: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], num_rows)


class _Margins(NamedTuple):
    """The contributions of each bucket and the bias to the difference between the two logits.

    The softmax depends only on that difference. Since it is linear in the embeddings, each one can
    be projected to a single scalar before averaging.
    """

    buckets: np.ndarray
    values: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        bucket_margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        bucket_margins[self.buckets] = self.values
        word_weights, words = _compute_word_weights(texts)
        return self.chances(
            word_weights,
            _compute_subword_weights(words).times(bucket_margins, words.rows),
            len(texts),
        )

    def chances(
        self, word_weights: _SparseMatrix, word_margins: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """Return each text's probability of label 1, given the word weights and word margins."""
        return np.exp(
            -np.logaddexp(0, -word_weights.times(word_margins, num_texts) - self.bias)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The embeddings of all subword buckets seen in training, and the softmax layer."""

    buckets: np.ndarray
    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. A text with no words is scored by the bias alone."""
        margins = self._margins()
        return map_texts(
            text, lambda texts: pa.array(margins.predict(texts)), "double", 1 << 20
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the scores for a batch of texts."""
        return self._margins().predict(texts)

    def _margins(self) -> _Margins:
        direction = (self.layer[1] - self.layer[0]).astype(np.float32)
        bucket_margins = np.einsum("ij,j->i", self.vectors, direction)
        return _Margins(self.buckets, bucket_margins, self.bias[1] - self.bias[0])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
    steps: int = 120,
) -> ToxicityModel:
    """Train on a sample capped by `max_documents` and `max_bytes`; see `sample_labelled_documents`.

    Every subword in the sample gets an embedding. If no document is labelled 1, the model never
    predicts toxicity.
    """
    sample = sample_labelled_documents(
        docs, labels, label, max_documents, max_bytes
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` and `predicted` to every row, including duplicates, based only on its text."""
    return with_prediction(docs, model.score(F.col("text")))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the remaining rows unchanged."""
    return docs.where(model.score(F.col("text")) < THRESHOLD)


def train(texts: pa.Array, labels: np.ndarray, steps: int) -> ToxicityModel:
    """Jointly fit the embeddings and layer by gradient descent on the log loss, with a fixed seed.

    Each embedding is scaled by its bucket's relevance (see `_compute_bucket_relevance`). Otherwise
    the many rare subwords would overfit the sample before the informative ones are learned. The
    penalty applies to the scaled norm, so a rare subword learns more slowly but is not penalized
    more than any other.
    """
    word_weights, words = _build_vocabulary(texts)
    buckets, chunks = _word_buckets(words)
    relevance = _compute_bucket_relevance(
        word_weights, chunks, labels, words.rows, len(buckets)
    )

    rng = np.random.default_rng(0)
    prior = (labels.sum() + 0.1) / (len(labels) + 1)
    embeddings = 0.01 * rng.standard_normal((len(buckets), _DIMENSIONS), np.float32)
    weights = {
        "layer": rng.normal(0, 0.2, (2, _DIMENSIONS)),
        "bias": np.log([1 - prior, prior]),
    }
    model = ToxicityModel(buckets, embeddings, **weights)
    optimizer = Adam(weights)
    blocks = [
        slice(start, start + _STEP_ROWS) for start in range(0, len(buckets), _STEP_ROWS)
    ]
    block_optimizers = [Adam({"vectors": embeddings[block]}) for block in blocks]
    for step in range(steps):
        margins = model._margins()
        word_values = _word_means(chunks, margins.values * relevance)
        errors = (
            margins.chances(word_weights, word_values, len(labels)) - labels
        ) / len(labels)
        word_values = (
            word_weights.transposed().times(errors, words.rows).astype(np.float32)
        )
        for word_slice, chunk in chunks:
            word_values[word_slice] /= chunk.sizes
        bucket_gradients = _bucket_sums(chunks, word_values, len(buckets)) * relevance
        direction = (model.layer[1] - model.layer[0]).astype(np.float32)
        gradients = {
            "layer": np.outer(
                [-1, 1], np.einsum("i,ij->j", bucket_gradients, embeddings)
            ),
            "bias": np.array([-1, 1]) * errors.sum(),
        }
        optimizer.step(
            gradients, learning_rate := _LEARNING_RATE * min(1, 3 * (1 - step / steps))
        )
        for block, block_optimizer in zip(blocks, block_optimizers, strict=True):
            norms = np.sqrt(
                np.einsum("ij,ij->i", embeddings[block], embeddings[block]) + 0.01
            )
            shrinkage = (
                embeddings[block] * (_SPARSITY * relevance[block] / norms)[:, None]
            )
            block_optimizer.step(
                {"vectors": np.outer(bucket_gradients[block], direction) + shrinkage},
                learning_rate,
            )
    embeddings *= relevance[:, None]
    return model


def _compute_word_weights(texts: pa.Array) -> tuple[_SparseMatrix, RaggedArray]:
    """Return the text-by-word matrix of averaging weights, and the distinct words.

    A word is a lowercased run of letters and digits. Consecutive repeats of a word count once.
    """
    code_points = to_code_points([text.lower() for text in texts.to_pylist()])
    is_word_char = (
        map_code_points(code_points.values, lambda c: c.isalnum() or is_letter(c)) > 0
    )
    words, offsets = split_words(code_points, is_word_char)
    word_ids, unique_indices = factorize(words.hashes())
    text_words = RaggedArray(word_ids, offsets)
    text_words = text_words.where(
        (word_ids != np.roll(word_ids, 1)) | (text_words.places() == 0)
    )
    packed_indices, counts = np.unique(
        text_words.owners() << 32 | text_words.values, return_counts=True
    )
    rows = (packed_indices >> 32).astype(np.int32)
    weights = (counts / (text_words.sizes[rows] + _BLANK_WORDS)).astype(np.float32)
    return _SparseMatrix(rows, packed_indices.astype(np.int32), weights), words.take(
        unique_indices
    )


def _compute_subword_weights(words: RaggedArray) -> _SparseMatrix:
    """Return the word-by-bucket matrix of averaging weights."""
    padded = RaggedArray.of_sizes(
        np.full(len(words.values) + 2 * words.rows, 32), words.sizes + 2
    )
    padded.values[concat_ranges(padded.offsets[:-1] + 1, words.sizes)] = words.values
    word_ids = padded.owners()
    remaining_chars = padded.offsets[1:][word_ids] - np.arange(len(word_ids))
    rows = [np.arange(words.rows)]
    hashes = [words.hashes()]
    rolling_hash = np.zeros(len(word_ids), np.uint64)
    for size in range(1, LONGEST_GRAM + 1):
        rolling_hash = (
            rolling_hash + np.roll(padded.values, 1 - size).view(np.uint64)
        ) * _MULTIPLIER
        if size >= SHORTEST_GRAM:
            rows.append(word_ids[remaining_chars >= size])
            hashes.append(rolling_hash[remaining_chars >= size])
    rows = np.concatenate(rows)
    buckets = np.concatenate(hashes) >> 64 - _BUCKET_BITS
    return _SparseMatrix(rows, buckets.view(np.int64), 1 / np.bincount(rows)[rows])


def _word_buckets(
    words: RaggedArray,
) -> tuple[np.ndarray, list[tuple[slice, RaggedArray]]]:
    """Return the sorted distinct buckets and, in chunks, each word's indices into them."""
    seen = np.zeros(1 << _BUCKET_BITS, bool)
    chunks = []
    for start, end in iter_slice_bounds(words.offsets, 1 << 16):
        subwords = _compute_subword_weights(words.take(np.arange(start, end)))
        seen[subwords.columns] = True
        columns = subwords.columns[np.argsort(subwords.rows, kind="stable")].astype(
            np.int32
        )
        chunks.append(
            (
                slice(start, end),
                RaggedArray.of_sizes(columns, np.bincount(subwords.rows)),
            )
        )
    positions = np.cumsum(seen, dtype=np.int32)
    for _, chunk in chunks:
        chunk.values[:] = positions[chunk.values] - 1
    return np.flatnonzero(seen).astype(np.int32), chunks


def _word_means(
    chunks: list[tuple[slice, RaggedArray]], bucket_values: np.ndarray
) -> np.ndarray:
    """Average `bucket_values` over each word's subwords."""
    means = [
        chunk.sums(bucket_values.take(chunk.values)) / chunk.sizes
        for _, chunk in chunks
    ]
    return np.concatenate(means)


def _bucket_sums(
    chunks: list[tuple[slice, RaggedArray]], word_values: np.ndarray, num_buckets: int
) -> np.ndarray:
    """For each bucket, sum `word_values` over the words it occurs in."""
    sums = np.zeros(num_buckets, word_values.dtype)
    for word_slice, chunk in chunks:
        np.add.at(sums, chunk.values, np.repeat(word_values[word_slice], chunk.sizes))
    return sums


def _build_vocabulary(texts: pa.Array) -> tuple[_SparseMatrix, RaggedArray]:
    """Run `_compute_word_weights` over the sample in batches and merge the results."""
    vocabulary: dict[bytes, int] = {}
    parts, row_offset = [], 0
    for batch in iter_text_slices(texts, 1 << 20):
        word_weights, words = _compute_word_weights(batch)
        word_ids = [
            vocabulary.setdefault(word, len(vocabulary))
            for word in words.to_binary().to_pylist()
        ]
        columns = np.array(word_ids, np.int32)[word_weights.columns]
        parts.append(
            _SparseMatrix(word_weights.rows + row_offset, columns, word_weights.values)
        )
        row_offset += len(batch)
    sizes = np.fromiter(map(len, vocabulary), np.int64) // 4
    return _SparseMatrix.joined(parts), RaggedArray(
        np.frombuffer(b"".join(vocabulary), "<u4"), sizes_to_offsets(sizes)
    )


def _compute_bucket_relevance(
    word_weights: _SparseMatrix,
    chunks: list[tuple[slice, RaggedArray]],
    labels: np.ndarray,
    num_words: int,
    num_buckets: int,
) -> np.ndarray:
    """Estimate each bucket's probability of association with a label, using BIC (Schwarz, 1978)."""
    doc_freq = np.bincount(word_weights.columns, minlength=num_words)
    toxic_doc_freq = np.bincount(
        word_weights.columns[(labels == 1)[word_weights.rows]], minlength=num_words
    )
    totals = _bucket_sums(chunks, doc_freq, num_buckets)
    log_likelihood_ratio = np.zeros(num_buckets)
    for class_doc_freq in (toxic_doc_freq, doc_freq - toxic_doc_freq):
        counts = _bucket_sums(chunks, class_doc_freq, num_buckets)
        nonzero = counts > 0
        base_rate = class_doc_freq.sum() / max(doc_freq.sum(), 1)
        log_likelihood_ratio[nonzero] += counts[nonzero] * np.log(
            counts[nonzero] / totals[nonzero] / base_rate
        )
    return sigmoid(log_likelihood_ratio - np.log(max(doc_freq.sum(), 1)) / 2).astype(
        np.float32
    )
