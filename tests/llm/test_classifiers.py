"""Test the quality and toxicity classifiers: holdout recall, model properties and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cutbook.llm import quality, queries, toxicity
from cutbook.llm.corpus import read_table
from cutbook.llm.training import sample_labelled_documents
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text, random_words
from tests.support import collect_multiset, collect_dicts, table, collect_tuples

MODELS = [
    (quality.fit_quality, quality.score_quality),
    (toxicity.fit_toxicity, toxicity.score_toxicity),
]


def make_labels_df(spark, rows):
    return table(spark, rows, "doc_id bigint, y int")


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_holdout_recall_meets_threshold_for_both_classes(
    spark, large_sample, query, label, least
):
    scored_df = query(spark, large_sample).where("held_out")
    labelled_df = scored_df.join(read_table(spark, large_sample, "labels"), "doc_id")
    recall_df = labelled_df.groupBy(label).agg(
        F.avg((F.col(label) == F.col("predicted")).cast("int"))
    )
    assert [recall >= least for _, recall in collect_tuples(recall_df)] == [True, True]


def test_attention_gradients_match_finite_differences():
    bags = quality.extract_passage_features([random_text(1, 30), "", "## !! " * 9], 8)
    labels = np.array([1, 0, 0])
    model = quality.train(bags, labels, 8, steps=3)

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.forward(bags).scores)).mean()

    for name, gradient in model.gradients(bags, labels).items():
        step = np.random.default_rng(0).normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2, abs=1e-14
        )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(seed: int, noise_index: int | None) -> str:
        return " ".join(
            "$$ " * 10 if n == noise_index else random_text(seed + n, 10)
            for n in range(12)
        )

    rows = [(n, make_text(12 * n, n % 12 if n % 5 < 2 else None)) for n in range(150)]
    labels_df = make_labels_df(spark, [(n, int(n % 5 >= 2)) for n in range(150)])
    model = quality.fit_quality(
        documents(spark, rows), labels_df, "y", passage_words=10
    )
    unseen_df = documents(spark, [(1, make_text(9000, 7)), (2, make_text(9100, None))])
    text_col = F.col("text")
    result_df = unseen_df.select(
        model.score(text_col).alias("score"), model.attention(text_col)
    )
    (noisy_score, weights), (clean_score, _) = collect_tuples(result_df)
    assert noisy_score < 0.1 < 0.9 < clean_score
    assert np.argmax(weights) == 7 and sum(weights) == pytest.approx(1)


def test_subwords_detect_unseen_toxic_misspellings():
    # The insult is made up for the test.
    def make_text(seed: int, *extra: str) -> str:
        return " ".join(
            random.Random(seed).sample(
                [*random_words(seed, 30), *extra], 30 + len(extra)
            )
        )

    labels = np.arange(400) % 4 == 0
    texts = [
        make_text(n, *["grumblewit"] * int(is_toxic))
        for n, is_toxic in enumerate(labels)
    ]
    model = toxicity.train(pa.array(texts), labels.astype(int), steps=120)
    unseen = [
        make_text(900, "GRUMBLEWITT!"),
        make_text(901, "grummblewit"),
        make_text(902),
    ]
    assert (model.predict(pa.array(unseen)) >= 0.5).tolist() == [True, True, False]


def test_learns_rare_insults_in_large_vocabulary():
    # The insults are random letters, made up for the test.
    rng = random.Random(1)
    neutral_words = random_words(1, 300)
    insults = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(300)
    ]
    common, rare = insults[:200], insults[200:]

    def make_texts(suffixes: list[str]) -> pa.Array:
        return pa.array(
            [" ".join([*rng.sample(neutral_words, 12), suffix]) for suffix in suffixes]
        )

    suffixes = common * 6 + rare * 3 + [""] * 3000
    model = toxicity.train(
        make_texts(suffixes), np.array([*map(bool, suffixes)], int), steps=120
    )
    assert (model.predict(make_texts(rare)) >= 0.5).sum() == len(rare)
    assert (model.predict(make_texts([""] * 200)) < 0.5).all()


@pytest.mark.parametrize(("fit", "score"), MODELS)
def test_edge_case_scores_depend_only_on_text(spark, odd_docs, fit, score):
    labels_df = make_labels_df(
        spark, [(1, 0), (2, 0), (4, 0), (5, 1), (5, 0), (6, None), (None, 1), (9, 1)]
    )
    scored_df = score(odd_docs, fit(odd_docs, labels_df, "y", steps=5))
    rows = collect_dicts(scored_df)
    assert len(rows) == len(EDGE_CASE_ROWS) and sorted(scored_df.columns) == sorted(
        odd_docs.columns
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    text_scores = {(row["text"] or "", round(row["score"], 9)) for row in rows}
    assert len(text_scores) == len({text or "" for _, text in EDGE_CASE_ROWS})


@pytest.mark.parametrize(
    ("fit", "score", "neutral"), [(*MODELS[0], 0.5), (*MODELS[1], 0.1)]
)
def test_empty_input_yields_neutral_model_and_no_rows(
    spark, no_docs, fit, score, neutral
):
    model = fit(no_docs, make_labels_df(spark, []), "y")
    assert score(no_docs, model).isEmpty()
    assert score(documents(spark, [(1, "a")]), model).first().score == pytest.approx(
        neutral
    )


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(0, "x" * 5000), *((n, "y" * 36) for n in range(1, 200))]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    assert sample_labelled_documents(docs_df, labels_df, "y", 7, 10**6).count() == 7
    sample = collect_multiset(
        sample_labelled_documents(docs_df, labels_df, "y", 500, 3000)
    )
    assert sample.total() == 30
    assert sample == collect_multiset(
        sample_labelled_documents(docs_df.repartition(3), labels_df, "y", 500, 3000)
    )
