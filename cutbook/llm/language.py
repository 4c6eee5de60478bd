"""Language identification by character n-gram models with interpolated Kneser-Ney smoothing.

Spark counts the n-grams of all training documents and estimates a model for each language (Chen
and Goodman, 1998). A text is assigned the language with the lowest cross-entropy, in bits per
character. It is rejected if that score exceeds a threshold calibrated on held-out texts.

N-grams are never pruned. Models whose n-gram count is small enough are sent to the executors in
full. Larger ones stay in a table, and each block of texts is joined with only the entries it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.llm.arrays import (
    RaggedArray,
    to_code_points,
    factorize,
    is_letter,
    concat_ranges,
    iter_text_slices,
    map_code_points,
)
from cutbook.llm.batches import map_texts
from cutbook.llm.corpus import text_or_empty
from cutbook.operators.joins import lookup_join
from cutbook.scratch import write_through

UNDETERMINED = "und"

_RESULT_FIELDS = {
    "language": "string",
    "closest": "string",
    "confidence": "double",
    "bits_per_char": "double",
    "n_scored": "bigint",
    "rejected": "boolean",
}
_RESULT_TYPE = f"struct<{', '.join(map(': '.join, _RESULT_FIELDS.items()))}>"
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20
# Approximate bytes of text per lookup in a stored model. This bounds the entries in a task.
_BLOCK_BYTES = 2 << 20
# A task aggregates its buffered counts above this many rows, and flushes if over half as many remain.
_MAX_BUFFERED_COUNTS = 1 << 20
# Base distribution for interpolating the lowest order: uniform over roughly all Unicode letters.
_UNIFORM_PROBABILITY = 2.0**-17
# One in this many distinct texts is initially held out to calibrate the rejection threshold.
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
# Beyond about this many characters, topic affects cross-entropy more than sampling noise does.
_SETTLED_LENGTH = 500
# Confidence is based on this many average characters. Using all would make even mixed text certain.
_EVIDENCE_LENGTH = 8


class HashTable(NamedTuple):
    """Lookup table keyed by 64-bit hash, stored as two arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.values[indices], default)


class CharacterModel(NamedTuple):
    """Character n-gram model for one language.

    P(c | context) = mass(context c) + backoff(context) P(c | shorter context).
    """

    mass: HashTable
    backoff: HashTable


@dataclass(frozen=True)
class LanguageModel:
    """In-memory models for all languages, with each language's baseline cross-entropy."""

    order: int
    models: dict[str, CharacterModel]
    usual_bits: dict[str, float]
    max_excess: float = np.inf

    @property
    def languages(self) -> list[str]:
        return list(self.models)

    def identify(self, text: Column) -> Column:
        """Return a struct of the columns that `identify_language` adds."""
        return map_texts(text, self._identify, _RESULT_TYPE, _SLICE_BYTES)

    def identify_rows(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a `row` struct, with its language prediction in `found`."""
        return docs.select(
            F.struct("*").alias("row"), self.identify(F.col("text")).alias("found")
        )

    def chances(self, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last character | preceding characters) for each language and n-gram."""
        probs = np.full((len(self.models), len(ngrams)), _UNIFORM_PROBABILITY)
        for size in range(1, self.order + 1):
            hashes, unique_indices, inverse = np.unique(
                _hash_ngrams(ngrams[:, -size:]), True, True
            )
            context_hashes = _hash_ngrams(ngrams[unique_indices, -size:-1])
            for lang_probs, model in zip(probs, self.models.values(), strict=True):
                lang_probs *= model.backoff.get(context_hashes, 1.0)[inverse]
                lang_probs += model.mass.get(hashes, 0.0)[inverse]
        return probs

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        ngram_ids, ngrams = _extract_ngrams(texts.to_pylist(), self.order)
        languages = np.array([*self.models] or [UNDETERMINED], object)
        costs = [
            ngram_ids.sums(row.take(ngram_ids.values))
            for row in -np.log2(self.chances(ngrams))
        ]
        costs = np.array(costs or [np.zeros(len(texts))])
        best = costs.argmin(axis=0)
        lengths = ngram_ids.sizes
        is_unknown = (lengths == 0) | (not self.models)
        bits = costs.min(axis=0) / np.maximum(lengths, 1)
        max_baseline = max(self.usual_bits.values(), default=np.inf)
        baselines = np.array(
            [self.usual_bits.get(lang, max_baseline) for lang in languages]
        )
        is_rejected = is_unknown | (
            _normalized_excess_cost(bits, baselines[best], lengths) > self.max_excess
        )
        log_ratios = (costs.min(axis=0) - costs) / np.maximum(
            lengths / _EVIDENCE_LENGTH, 1
        )
        columns = [
            pa.array(np.where(is_rejected, UNDETERMINED, languages[best]), pa.string()),
            pa.array(np.where(is_unknown, UNDETERMINED, languages[best]), pa.string()),
            pa.array(np.where(is_unknown, 0, 1 / np.exp2(log_ratios).sum(axis=0))),
            pa.array(bits, mask=is_unknown),
            pa.array(lengths),
            pa.array(is_rejected),
        ]
        return pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))


@dataclass(frozen=True)
class StoredLanguageModel:
    """A table-backed `LanguageModel` that does not need to fit in memory.

    Each entry has a `lang`, a `hash` and a `value`. The value is a backoff weight if `is_context`
    is true, and a probability mass otherwise.
    """

    order: int
    languages: list[str]
    entries: DataFrame
    usual_bits: dict[str, float]
    max_excess: float = np.inf

    def fetch(self) -> LanguageModel:
        """Collect the full model into driver memory."""
        models = _build_character_models(self.entries.toArrow(), self.languages)
        return LanguageModel(self.order, models, self.usual_bits, self.max_excess)

    def identify_rows(self, docs: DataFrame) -> DataFrame:
        """Return each input row as a `row` struct, with its language prediction in `found`.

        `docs` is read three times. Texts are deduplicated before scoring to avoid skewed blocks.
        """
        order, languages = self.order, self.languages
        empty_model = LanguageModel(order, {}, self.usual_bits, self.max_excess)

        def get_lookup_keys(block: pa.Table) -> pa.Table:
            hashes = _get_lookup_hashes(block["text"].combine_chunks(), order).view(
                np.int64
            )
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
            )

        def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            model = replace(
                empty_model, models=_build_character_models(entries, languages)
            )
            chunks = iter_text_slices(block["text"].combine_chunks(), _SLICE_BYTES)
            predictions = pa.concat_arrays([model._identify(chunk) for chunk in chunks])
            return pa.table({"digest": block["digest"], "found": predictions})

        text = text_or_empty()
        digest = F.unhex(F.sha2(text, 256)).alias("digest")
        (total_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length(text)))).first()
        block_id = F.pmod(F.xxhash64(text), total_bytes // _BLOCK_BYTES + 1)

        def build_blocks() -> DataFrame:
            grouped = docs.groupBy(block_id.alias("block")).agg(
                F.collect_set(text).alias("texts")
            )
            return grouped.select("block", F.explode("texts").alias("text"))

        lookup_keys = (
            build_blocks()
            .groupBy("block")
            .applyInArrow(get_lookup_keys, "block bigint, hash bigint")
        )
        block_entries = lookup_keys.join(self.entries, "hash").groupBy("block")
        cogrouped = (
            build_blocks().select("*", digest).groupBy("block").cogroup(block_entries)
        )
        scored = cogrouped.applyInArrow(
            score_block, f"digest binary, found {_RESULT_TYPE}"
        )
        rows = docs.select(digest, F.struct("*").alias("row"))
        return lookup_join(rows, scored, ["digest"]).drop("digest")


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    order: int = 4,
    false_rejection_rate: float = 0.005,
    max_grams: int = 2_000_000,
) -> LanguageModel | StoredLanguageModel:
    """Fit a model on all labelled rows that contain a letter, including duplicate rows.

    `max_grams` limits the size of a model that is collected and sent to the executors. If the
    corpus has more n-grams, the model stays in the shared folder and gives the same results through
    joins. The rejection threshold is calibrated to reject about `false_rejection_rate` of the texts
    written in a trained language. A language with too few calibration texts falls back to the
    highest threshold among the calibrated languages, if there are any.
    """
    is_holdout = F.pmod(F.xxhash64(text_or_empty()), _CALIBRATION_FOLDS) == 0
    texts = docs.where(F.col(label).isNotNull()).select(
        F.col(label).cast("string").alias("lang"),
        is_holdout.alias("spare"),
        text_or_empty().alias("text"),
    )
    counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order),
        "lang string, spare boolean, gram string, n bigint",
    )
    entries = _estimate_model_entries(counts, order)
    model_sizes = (
        entries.where(~F.col("is_context")).groupBy("final", "lang").count().collect()
    )
    calibration_model, final_model = (
        StoredLanguageModel(
            order,
            sorted(row["lang"] for row in model_sizes if row["final"] == is_final),
            entries.where(F.col("final") == is_final).drop("final"),
            {},
        )
        for is_final in (False, True)
    )
    if sum(row["count"] for row in model_sizes if row["final"]) <= max_grams:
        calibration_model = calibration_model.fetch()
        final_model = final_model.fetch()
    return replace(
        final_model,
        **_calibrate(calibration_model, texts.where("spare"), false_rejection_rate),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Add language prediction columns to every row, including duplicates, using only its text.

    `closest` is the language with the lowest cross-entropy, with ties broken by name, and
    `confidence` is its posterior probability given an average word of the text. `bits_per_char` is
    its cross-entropy over `n_scored` characters. `language` equals `closest`, or `und` if the
    prediction is `rejected`. A text without letters, or any text if the model is empty, is rejected
    with `closest` set to `und` and confidence 0.
    """
    return model.identify_rows(docs.drop(*_RESULT_FIELDS)).select("row.*", "found.*")


def _extract_ngrams(texts: list[str], order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the ID of the n-gram ending at each character, and the distinct n-grams by ID.

    Texts are lower-cased, each run of non-letters is collapsed to one space, and the context of the
    first letter is padded with spaces. A text without letters has no n-grams.
    """
    normalized = [
        f"{text.lower()} " if any(map(str.isalpha, text)) else "" for text in texts
    ]
    characters = to_code_points(normalized)
    code_points = map_code_points(
        characters.values, lambda c: ord(c) if is_letter(c) else _SPACE
    )
    is_word = code_points != _SPACE
    characters = RaggedArray(code_points, characters.offsets).where(
        is_word | np.roll(is_word, 1)
    )
    starts = concat_ranges(
        characters.offsets[:-1] + order * np.arange(len(texts)), characters.sizes
    )
    padded = np.full(len(starts) + order * (len(texts) + 1), _SPACE, np.uint64)
    padded[starts + order - 1] = characters.values
    windows = sliding_window_view(padded, order)
    ngram_ids, unique_indices = factorize(_hash_ngrams(windows)[starts])
    return (
        RaggedArray(ngram_ids.astype(np.int64), characters.offsets),
        windows[starts[unique_indices]],
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(ngrams), _HASH_MULTIPLIER)
    for column in ngrams.T:
        hashes += column
        hashes *= _HASH_MULTIPLIER
    return hashes


def _get_lookup_hashes(texts: pa.Array, order: int) -> np.ndarray:
    """Return the distinct n-gram and context hashes, of all orders, needed to score the texts."""
    hashes = []
    for chunk in iter_text_slices(texts, _SLICE_BYTES):
        _, ngrams = _extract_ngrams(chunk.to_pylist(), order)
        for size in range(1, order + 1):
            hashes += [
                _hash_ngrams(ngrams[:, -size:]),
                _hash_ngrams(ngrams[:, -size:-1]),
            ]
    return pc.unique(pa.chunked_array(hashes)).to_numpy()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the highest-order n-grams in one partition."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "spare", "gram"], use_threads=False
        )
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer = []
    for counts in (table for batch in batches for table in _count_batch(batch, order)):
        buffer.append(counts)
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from sum_counts(buffer).to_batches()


def _count_batch(batch: pa.RecordBatch, order: int) -> Iterator[pa.Table]:
    for lang, is_holdout in set(
        zip(batch["lang"].to_pylist(), batch["spare"].to_pylist(), strict=True)
    ):
        mask = pc.and_(
            pc.equal(batch["lang"], lang), pc.equal(batch["spare"], is_holdout)
        )
        for texts in iter_text_slices(batch["text"].filter(mask), _SLICE_BYTES):
            ngram_ids, ngrams = _extract_ngrams(texts.to_pylist(), order)
            yield pa.table(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "spare": pa.repeat(is_holdout, len(ngrams)),
                    "gram": pa.array(
                        ngrams.astype("<u4").ravel().view(f"<U{order}"), pa.string()
                    ),
                    "n": np.bincount(ngram_ids.values),
                }
            )


def _estimate_model_entries(counts: DataFrame, order: int) -> DataFrame:
    """Estimate `StoredLanguageModel` entries both with (`final`) and without the held-out texts."""
    model_keys = ["final", "lang"]
    final_flags = F.when(F.col("spare"), F.lit([True])).otherwise(F.lit([True, False]))
    highest_order = counts.withColumn("final", F.explode(final_flags)).groupBy(
        *model_keys, "gram"
    )
    highest_order = write_through(highest_order.agg(F.sum("n").alias("n")))
    # Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    suffixes = F.array(*(F.right("gram", F.lit(size)) for size in range(2, order + 1)))
    observed = highest_order.select(
        *model_keys, F.explode(suffixes.cast("array<string>")).alias("gram")
    )
    lower_orders = observed.distinct().groupBy(
        *model_keys, F.substr("gram", F.lit(2)).alias("gram")
    )
    ngrams = write_through(
        highest_order.unionByName(lower_orders.agg(F.count("*").alias("n")))
    )
    ngrams = ngrams.withColumn("size", F.length("gram"))
    ngrams = ngrams.withColumn("context", F.left("gram", F.col("size") - 1))

    n1, n2 = (F.count_if(F.col("n") == frequency) + 1 for frequency in (1, 2))
    discounts = ngrams.groupBy(*model_keys, "size").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    contexts = ngrams.groupBy(*model_keys, "size", "context").agg(
        F.sum("n").alias("total"), F.count("*").alias("followers")
    )
    contexts = lookup_join(contexts, discounts, [*model_keys, "size"]).drop("size")
    mass = (F.col("n") - F.col("discount")) / F.col("total")
    masses = lookup_join(ngrams, contexts, [*model_keys, "context"]).select(
        *model_keys,
        F.lit(False).alias("is_context"),
        mass.cast("float").alias("value"),
        "gram",
    )
    # A context's backoff weight is 1 minus the total probability mass of its n-grams.
    backoff = F.col("discount") * F.col("followers") / F.col("total")
    backoffs = contexts.select(
        *model_keys, F.lit(True), backoff.cast("float"), "context"
    )
    schema = "final boolean, lang string, is_context boolean, value float, hash bigint"
    return write_through(masses.union(backoffs).mapInArrow(_hash_ngram_batches, schema))


def _hash_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams = to_code_points(batch["gram"].to_pylist())
        hashes = np.empty(ngrams.rows, np.uint64)
        for size in np.unique(ngrams.sizes):
            indices = np.flatnonzero(ngrams.sizes == size)
            hashes[indices] = _hash_ngrams(
                ngrams.take(indices).values.reshape(len(indices), size)
            )
        yield batch.drop_columns("gram").append_column(
            "hash", pa.array(hashes.view(np.int64))
        )


def _build_character_models(
    entries: pa.Table, languages: list[str]
) -> dict[str, CharacterModel]:
    """Build a model for each language, including languages with no entries."""

    def build_hash_table(rows: pa.Table) -> HashTable:
        hashes = rows["hash"].to_numpy().view(np.uint64)
        sort_indices = np.argsort(hashes)
        return HashTable(hashes[sort_indices], rows["value"].to_numpy()[sort_indices])

    models = {}
    for lang in languages:
        lang_rows = entries.filter(pc.equal(entries["lang"], lang))
        masses = lang_rows.filter(pc.invert(lang_rows["is_context"]))
        backoffs = lang_rows.filter(lang_rows["is_context"])
        models[lang] = CharacterModel(
            build_hash_table(masses), build_hash_table(backoffs)
        )
    return models


def _normalized_excess_cost(
    bits: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return cross-entropy minus the baseline, scaled for similar variance across text lengths."""
    return (bits - baselines) / np.sqrt(
        1 / np.maximum(lengths, 1) + 1 / _SETTLED_LENGTH
    )


def _calibrate(
    model: LanguageModel | StoredLanguageModel,
    spare: DataFrame,
    false_rejection_rate: float,
) -> dict:
    """Estimate each language's mean cross-entropy and the rejection threshold on held-out texts.

    `spare` holds texts that `model` was not trained on. Only a histogram of rounded scores and
    lengths is collected, which bounds driver memory.
    """
    predictions = model.identify_rows(spare).select("row.lang", "found")
    histogram = predictions.groupBy(
        F.when(F.col("found.closest") == F.col("lang"), F.col("lang")).alias("lang"),
        (F.round(F.col("found.bits_per_char") * 64) / 64).alias("bits"),
        F.pow(2, F.round(F.log2("found.n_scored") * 2) / 2).alias("length"),
    )
    histogram = histogram.count().toArrow().drop_null()
    histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    langs, bits, lengths, counts = (column.to_numpy() for column in histogram.columns)
    baselines = {
        lang: float(np.average(bits[lang_mask], weights=counts[lang_mask]))
        for lang in model.languages
        if counts[lang_mask := langs == lang].sum() >= _MIN_CALIBRATION_TEXTS
    }
    if not baselines:
        return {}
    has_baseline = np.isin(langs, list(baselines))
    excess = _normalized_excess_cost(
        bits[has_baseline],
        np.array([baselines[lang] for lang in langs[has_baseline]]),
        lengths[has_baseline],
    )
    threshold = np.quantile(
        excess,
        1 - false_rejection_rate,
        method="inverted_cdf",
        weights=counts[has_baseline],
    )
    return {"usual_bits": baselines, "max_excess": float(threshold)}
