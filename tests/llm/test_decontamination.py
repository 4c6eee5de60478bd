"""Test phrase search on the positional index against a brute-force sliding window."""

import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq

from cutbook.llm import queries
from cutbook.llm.decontamination import (
    PositionalIndex,
    measure_contamination,
    find_phrases,
)
from cutbook.operators import joins
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, REPEATED, VERY_LONG_TEXT, documents
from tests.support import (
    collect_multiset,
    executed_plans,
    settings,
    table,
    collect_tuples,
)


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id bigint, text string")


def test_sample_matches_reference_without_python_udfs(spark, sample, corpus):
    hits = brute_force.find_benchmark_hits(
        corpus, collect_tuples(pq.read_table(f"{sample}/benchmark.parquet"))
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(encoded_ids).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, items) in hits.items()
        for encoded_ids in [",".join(sorted(map(str, items))).encode()]
    ]
    with executed_plans(spark) as plans:
        actual = collect_tuples(
            queries.benchmark_overlap(spark, sample).drop("n_near_items")
        )
    assert sorted(actual) == sorted(expected) and any(row[-1] for row in actual)
    assert not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Pandas")
    )


def test_small_vocabulary_matches_reference_without_broadcast(spark, monkeypatch):
    rng = random.Random(3)

    def make_text(token_limit: int) -> str:
        tokens = ["a ", "A,", "b_", "é\n", "É ", "K ", "k-", "1"]
        return "".join(rng.choices(tokens, k=rng.randrange(token_limit)))

    docs = [(n, make_text(60)) for n in range(150)]
    items = [(n % 25, make_text(9)) for n in range(30)]
    index = PositionalIndex.build(documents(spark, docs))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_tuples(
            measure_contamination(index, make_benchmark_df(spark, items), window=4)
        )
    assert {row[0]: row[1:4] for row in actual} == brute_force.find_benchmark_hits(
        docs, items, 4
    )


def test_tokenizer_lowercases_only_ascii_and_ignores_trailing_newline(spark):
    texts = [
        "GRÖßE",
        "Größe",
        "gRößE\n",
        "TITLE\n",
        "TİTLE",
        "\u212aelvin",
        "Kelvin😀",
        "\r\n",
    ]
    items = list(enumerate(["größe", "grÖße", "title", "kelvin", "KELVIN😀"]))
    index = PositionalIndex.build(documents(spark, enumerate(texts)))
    actual = collect_tuples(
        measure_contamination(index, make_benchmark_df(spark, items)).drop("near_items")
    )
    hits = brute_force.find_benchmark_hits(enumerate(texts), items)
    assert sorted(actual) == [(doc_id, *hit) for doc_id, hit in hits.items()]


def test_persisted_index_finds_proximity_matches(spark, tmp_path):
    texts = [
        "x rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b c x x d",
        "rare b c x x x d",
    ]
    docs_df = documents(spark, enumerate([*texts, "rare b c", "b c d " * 9]))
    PositionalIndex.build(docs_df, str(tmp_path / "index"))
    index = PositionalIndex(spark, str(tmp_path / "index"))
    items = [(7, "Rare b, c d!")]
    matches_df = find_phrases(index, make_benchmark_df(spark, items)).select(
        "key.doc_id", "start", "distance"
    )
    assert sorted(collect_tuples(matches_df)) == [
        (0, 1, 0),
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 2),
    ]


def test_edge_case_documents_and_benchmark_items(spark, odd_docs):
    items = [
        (1, REPEATED),
        (1, REPEATED),
        (2, None),
        (3, "?!"),
        (None, VERY_LONG_TEXT[-200:]),
    ]
    result_df = measure_contamination(
        PositionalIndex.build(odd_docs), make_benchmark_df(spark, items)
    )
    hits = brute_force.find_benchmark_hits(
        [(row, row[1]) for row in EDGE_CASE_ROWS], items
    )
    expected = Counter(
        (row[0], *hits[row][:2], len(hits[row][2])) for row in EDGE_CASE_ROWS
    )
    assert (
        collect_multiset(
            result_df.selectExpr("doc_id", "n_words", "n_hit", "size(items)")
        )
        == expected
    )


def test_empty_tables(spark, no_docs):
    assert measure_contamination(
        PositionalIndex.build(no_docs), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    index = PositionalIndex.build(documents(spark, [(1, "a b")]))
    assert collect_tuples(
        measure_contamination(index, make_benchmark_df(spark, []))
    ) == [(1, 2, 0, [], [])]
