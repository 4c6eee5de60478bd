"""A quality classifier that learns passage weights from document-level labels.

Each document is a bag of passages. A small network encodes each passage from its text statistics,
gated attention assigns each passage a weight, and the weighted mean of the encodings is scored
(Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018). A low-quality
passage can therefore determine the score of a long document instead of being averaged out.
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
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    sigmoid,
    map_code_points,
    mark_word_starts,
)
from cutbook.llm.batches import map_texts
from cutbook.llm.training import Adam, sample_labelled_documents, with_prediction

# Characters are counted by class. Each ASCII punctuation mark has its own class.
_LINE_BREAK, _SPACE, _LOWER, _UPPER, _CASELESS, _DIGIT, _OTHER, _FIRST_MARK = range(8)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_NUM_CHAR_CLASSES = _FIRST_MARK + len(_PUNCTUATION)
_NUM_WORD_LENGTH_BINS = 16
NUM_FEATURES = _NUM_CHAR_CLASSES + _NUM_WORD_LENGTH_BINS + 6

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class _ForwardPass(NamedTuple):
    """Activations from a forward pass: per-passage values, followed by per-bag values."""

    inputs: np.ndarray
    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted network; its size does not depend on the corpus."""

    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Empty text is treated as one empty passage."""
        return map_texts(
            text, lambda texts: pa.array(self._read(texts)[1].scores), "double"
        )

    def attention(self, text: Column) -> Column:
        """Return each passage's attention weight, in text order. The weights sum to 1."""

        def compute_attention(texts: pa.Array) -> pa.Array:
            bags, activations = self._read(texts)
            return RaggedArray(activations.attention, bags.offsets).to_lists()

        return map_texts(text, compute_attention, "array<double>")

    def forward(self, bags: RaggedArray) -> _ForwardPass:
        """Run a forward pass on bags of passage features."""
        w, bag_indices = self.weights, bags.owners()
        inputs = (bags.values - self.centre) / self.scale
        encodings = np.maximum(inputs @ w["encoder"] + w["encoder_bias"], 0)
        signals = np.tanh(encodings @ w["signal"])
        gates = sigmoid(encodings @ w["gate"])
        attention_logits = (signals * gates) @ w["interest"]
        attention = np.exp(
            attention_logits - bags.reduce(np.maximum, attention_logits)[bag_indices]
        )
        attention /= bags.sums(attention)[bag_indices]
        pooled = bags.sums(attention[:, None] * encodings)
        scores = sigmoid(pooled @ w["output"] + w["output_bias"])
        return _ForwardPass(
            inputs, encodings, signals, gates, attention, pooled, scores
        )

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss over the bags."""
        w = self.weights
        bag_indices = bags.owners()
        fwd = self.forward(bags)
        errors = (fwd.scores - labels) / bags.rows
        weighted_errors = errors[bag_indices] * fwd.attention
        d_attention_logits = weighted_errors * (
            (fwd.encodings - fwd.pooled[bag_indices]) @ w["output"]
        )
        d_product = np.outer(d_attention_logits, w["interest"])
        d_signal = d_product * fwd.gates * (1 - fwd.signals**2)
        d_gate = d_product * fwd.signals * fwd.gates * (1 - fwd.gates)
        d_encoding = (
            np.outer(weighted_errors, w["output"])
            + d_signal @ w["signal"].T
            + d_gate @ w["gate"].T
        )
        d_encoding *= fwd.encodings > 0
        return {
            "encoder": fwd.inputs.T @ d_encoding,
            "encoder_bias": d_encoding.sum(axis=0),
            "signal": fwd.encodings.T @ d_signal,
            "gate": fwd.encodings.T @ d_gate,
            "interest": d_attention_logits @ (fwd.signals * fwd.gates),
            "output": errors @ fwd.pooled,
            "output_bias": errors.sum(keepdims=True),
        }

    def _read(self, texts: pa.Array) -> tuple[RaggedArray, _ForwardPass]:
        bags = extract_passage_features(texts.to_pylist(), self.passage_words)
        return bags, self.forward(bags)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    passage_words: int = 48,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
) -> QualityModel:
    """Fit on a sample capped at `max_documents` and `max_bytes`; see `sample_labelled_documents`.

    Passage features are extracted on the executors, so no text is collected to the driver. With no
    labelled documents, the model scores every text 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts.to_pylist(), passage_words)
        return RaggedArray(bags.values.ravel(), bags.offsets * NUM_FEATURES).to_lists()

    sample_df = sample_labelled_documents(docs, labels, label, max_documents, max_bytes)
    features = map_texts(F.col("text"), featurize, "array<float>").alias("features")
    table = sample_df.select(
        "draw", F.xxhash64("text").alias("tie"), "label", features
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("tie", "ascending")])
    flat_features = RaggedArray.of_lists(table["features"].combine_chunks())
    bags = RaggedArray(
        flat_features.values.reshape(-1, NUM_FEATURES),
        flat_features.offsets // NUM_FEATURES,
    )
    return train(bags, table["label"].to_numpy(), passage_words, steps)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` and `predicted` to every row, including duplicates, using only `text`."""
    return with_prediction(docs, model.score(F.col("text")))


def train(
    bags: RaggedArray, labels: np.ndarray, passage_words: int, steps: int
) -> QualityModel:
    """Jointly train the encoder, attention and output layers with a fixed seed."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[0] ** -0.5, shape)

    weights = {
        "encoder": init_weights(NUM_FEATURES, _ENCODING_SIZE),
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "signal": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": init_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "interest": init_weights(_ATTENTION_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    if not bags.rows:
        return QualityModel(
            passage_words, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES), weights
        )
    mean = bags.values.mean(axis=0, dtype=np.float64)
    # Floor the standard deviation so characters that are rare in the sample cannot dominate.
    scale = np.maximum(bags.values.std(axis=0), 0.1)
    model = QualityModel(passage_words, mean, scale, weights)
    optimiser = Adam(weights)
    for step in range(steps):
        batch_indices = rng.integers(bags.rows, size=_BAGS_PER_STEP)
        gradients = model.gradients(bags.take(batch_indices), labels[batch_indices])
        gradients_with_decay = {
            name: gradients[name] + _WEIGHT_DECAY * weights[name] for name in weights
        }
        optimiser.step(gradients_with_decay, _LEARNING_RATE * (1 - step / steps))
    return model


def extract_passage_features(texts: list[str], passage_words: int) -> RaggedArray:
    """Return one bag per text, with one feature row per passage.

    Each text is split into the fewest near-equal passages of at most `passage_words` words. The
    features are the relative frequencies of character classes and word lengths, three repetition
    measures, and the passage size.
    """
    characters = to_code_points(texts)
    char_classes = map_code_points(characters.values, _classify_character)
    is_word_char = char_classes > _SPACE
    is_word_start = mark_word_starts(characters, is_word_char)
    word_starts = np.flatnonzero(is_word_start)
    word_offsets = np.searchsorted(word_starts, characters.offsets)
    n_words = np.diff(word_offsets)
    n_passages = np.maximum(-(-n_words // passage_words), 1)

    doc_indices = np.repeat(np.arange(len(texts)), n_passages)
    positions = concat_ranges(0, n_passages)
    first_words = (
        word_offsets[doc_indices]
        + positions * n_words[doc_indices] // n_passages[doc_indices]
    )
    first_chars = characters.offsets[doc_indices]
    first_chars[positions > 0] = word_starts[first_words[positions > 0]]
    class_counts = _histograms(
        RaggedArray(char_classes, np.append(first_chars, len(char_classes))),
        _NUM_CHAR_CLASSES,
    )

    word_chars = characters.values[is_word_char]
    words = RaggedArray(
        word_chars,
        np.append(np.flatnonzero(is_word_start[is_word_char]), len(word_chars)),
    )
    passages = RaggedArray(words.hashes(), np.append(first_words, words.rows))
    length_bins = np.minimum(words.sizes, _NUM_WORD_LENGTH_BINS) - 1
    length_counts = _histograms(
        RaggedArray(length_bins, passages.offsets), _NUM_WORD_LENGTH_BINS
    )

    char_counts = class_counts.sum(axis=1, keepdims=True)
    word_counts = passages.sizes[:, None]
    symbol_counts = class_counts[:, _OTHER:].sum(axis=1, keepdims=True)
    features = [
        np.sqrt(np.hstack([class_counts, symbol_counts]) / np.maximum(char_counts, 1)),
        np.sqrt(length_counts / np.maximum(word_counts, 1)),
        _repetition_features(passages) / np.maximum(word_counts, 1),
        np.log1p(np.hstack([word_counts, char_counts])) / 8,
    ]
    return RaggedArray(
        np.hstack(features, dtype=np.float32), sizes_to_offsets(n_passages)
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if is_letter(character):
        return (
            _LOWER
            if character.islower()
            else _UPPER if character.isupper() else _CASELESS
        )
    if character in _PUNCTUATION:
        return _FIRST_MARK + _PUNCTUATION.index(character)
    return _DIGIT if character.isdigit() else _OTHER


def _histograms(bin_indices: RaggedArray, n_bins: int) -> np.ndarray:
    flat_indices = (
        np.repeat(np.arange(bin_indices.rows) * n_bins, bin_indices.sizes)
        + bin_indices.values
    )
    return np.bincount(flat_indices, minlength=bin_indices.rows * n_bins).reshape(
        -1, n_bins
    )


def _repetition_features(passages: RaggedArray) -> np.ndarray:
    """Count consecutive duplicate words, repeated words and repeated bigrams per passage."""
    passage_indices = passages.owners()
    word_hashes = splitmix64(passages.values + passage_indices.view(np.uint64))
    prev_hashes = np.where(passages.places() > 0, np.roll(word_hashes, 1), 0)
    counts = [
        np.bincount(
            passage_indices[word_hashes == prev_hashes], minlength=passages.rows
        )
    ]
    for ngram_hashes in (word_hashes, word_hashes + splitmix64(prev_hashes)):
        n_distinct = np.bincount(
            passage_indices[factorize(ngram_hashes)[1]], minlength=passages.rows
        )
        counts.append(passages.sizes - n_distinct)
    return np.column_stack(counts)
