"""Test language models against a Kneser-Ney reference, holdout data and unseen languages."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutbook.llm import language
from cutbook.llm.corpus import in_fold, read_table
from cutbook.llm.language import fit_language_model, identify_language
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_multiset, collect_dicts, table, collect_tuples


def kneser_ney(text: str, order: int):
    """Return a P(character | context) function fitted on one text, following Chen and Goodman."""
    padded = " " * (order - 1) + text + " "
    counts = {order: Counter(padded[i : i + order] for i in range(len(text) + 1))}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-17
        order_counts = counts[len(ngram)]
        n1, n2 = (1 + sum(n == freq for n in order_counts.values()) for freq in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            n for other, n in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(context_counts) * probability(ngram[1:])
        return (max(order_counts[ngram] - discount, 0) + backoff_mass) / sum(
            context_counts
        )

    return probability


def to_code_points(ngrams: list[str]) -> np.ndarray:
    return np.array([[*map(ord, ngram)] for ngram in ngrams], np.uint64)


def fit_on_text(spark, text: str, **options):
    return fit_language_model(
        table(spark, [("xx", text)], "lang string, text string"), **options
    )


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_language_model(
        read_table(spark, sample, "documents").where(~in_fold(3, 1))
    )


def test_probabilities_match_interpolated_kneser_ney(spark):
    text = random_text(1, 60, "abcdé")
    ngrams = [a + b + c for a in "aé z" for b in "bd z" for c in "ac z"]
    (actual,) = fit_on_text(spark, text, order=3).chances(to_code_points(ngrams))
    assert actual == pytest.approx([*map(kneser_ney(text, 3), ngrams)], rel=1e-5)


def test_model_exceeding_max_grams_is_unpruned_and_normalized(spark):
    text = random_text(1, 400, "abcd")
    ngrams = [a + b + c for a in "abcd " for b in "abcd " for c in "abcd z"]
    local_model = fit_on_text(spark, text, order=3, max_grams=120).fetch()
    assert len(local_model.models["xx"].mass.hashes) > 120
    (actual,) = local_model.chances(to_code_points(ngrams))
    assert actual == pytest.approx([*map(kneser_ney(text, 3), ngrams)], rel=1e-5)
    all_continuations = to_code_points(
        [f"ab{chr(code_point)}" for code_point in range(1, 2**17 + 1)]
    )
    assert local_model.chances(all_continuations).sum() == pytest.approx(1, abs=1e-5)


def test_stored_and_local_models_agree_on_imbalanced_languages(
    spark, monkeypatch, odd_docs, no_docs
):
    monkeypatch.setattr(language, "_BLOCK_BYTES", 1 << 14, raising=False)
    # Both languages are synthetic.
    rows = [
        *(("large", random_text(n, 80)) for n in range(400)),
        ("small", random_text(0, 6, "абвгдежик")),
    ]
    train_df = table(spark, rows, "lang string, text string")
    local_model = fit_language_model(train_df)
    stored_model = fit_language_model(train_df, max_grams=500)
    unseen_df = documents(
        spark, [(10, random_text(900, 40)), (11, random_text(901, 40, "абвгдежик"))]
    )
    result_df = identify_language(unseen_df, stored_model).select("doc_id", "closest")
    assert dict(collect_tuples(result_df)) == {10: "large", 11: "small"}

    assert (
        isinstance(stored_model, language.StoredLanguageModel)
        and stored_model.usual_bits
    )
    assert (stored_model.usual_bits, stored_model.max_excess) == (
        local_model.usual_bits,
        local_model.max_excess,
    )
    docs_df = odd_docs.unionByName(unseen_df, allowMissingColumns=True)
    assert collect_multiset(
        identify_language(docs_df, stored_model)
    ) == collect_multiset(identify_language(docs_df, local_model))
    assert identify_language(no_docs, stored_model).isEmpty()


def test_holdout_accuracy_and_rejection_rate(spark, sample, model):
    result_df = identify_language(
        read_table(spark, sample, "documents").where(in_fold(3, 1)), model
    )
    metrics = result_df.selectExpr(
        "avg(int(closest = lang))", "avg(int(rejected))"
    ).first()
    assert metrics[0] > 0.98 and metrics[1] < 0.08


def test_rejects_unseen_languages(spark, model):
    unseen_df = documents(
        spark,
        [(1, random_text(1, 40, "абвгдежик")), (2, random_text(2, 40, "kyjwzxoq"))],
    )
    result_df = identify_language(unseen_df, model).select("language", "rejected")
    assert collect_tuples(result_df) == [("und", True)] * 2


def test_training_and_inference_handle_edge_case_rows(odd_docs):
    docs_df = odd_docs.withColumn(
        "lang", F.when(F.col("doc_id") < 6, F.concat(F.lit("l"), "doc_id"))
    )
    fitted_model = fit_language_model(docs_df)
    rows = collect_dicts(identify_language(docs_df, fitted_model))
    assert list(fitted_model.models) == ["l4", "l5"] and len(rows) == len(
        EDGE_CASE_ROWS
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["closest"] != "und") == (0 < row["confidence"] <= 1) == has_letter


def test_empty_training_set_yields_undetermined_language(spark, no_docs):
    empty_model = fit_language_model(no_docs.withColumn("lang", F.lit("en")))
    assert identify_language(no_docs, empty_model).isEmpty()
    assert (
        identify_language(documents(spark, [(1, "abc")]), empty_model).first().closest
        == "und"
    )
