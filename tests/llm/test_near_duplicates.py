"""Test near-duplicate clusters against exact pairwise similarities."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from cutbook.llm import linking, queries
from cutbook.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.texts import documents, random_words
from tests.support import (
    collect_multiset,
    executed_plans,
    get_final_plan,
    settings,
    collect_tuples,
    find_unmeasured_broadcasts,
)


def make_edited_copies(count: int) -> list[tuple[int, str]]:
    """Generate three texts and chains of edited copies, many near the similarity threshold."""
    rng = random.Random(9)
    texts = [random_words(seed, 60) for seed in range(3)]
    while len(texts) < count:
        words = list(rng.choice(texts[: rng.choice([1, 3, count])]))
        for index in rng.sample(range(60), rng.randrange(7)):
            words[index] = rng.choice(
                [words[index].upper(), "other", f"new{len(texts)}"]
            )
        texts.append(words)
    return list(zip(rng.sample(range(10**6), count), map(" ".join, texts), strict=True))


def test_sample_clusters_match_brute_force(spark, sample, corpus):
    actual = collect_tuples(queries.near_duplicate_groups(spark, sample))
    assert sorted(actual) == sorted(brute_force.near_duplicates(corpus, 2))


@pytest.mark.parametrize(
    "task_links", [linking.MAX_TASK_LINKS, 0], ids=["few links", "many links"]
)
def test_clusters_exceeding_block_size_keep_all_links(spark, monkeypatch, task_links):
    monkeypatch.setattr(linking, "MAX_TASK_LINKS", task_links)
    docs = make_edited_copies(400)
    result_df = find_near_duplicates(
        documents(spark, docs), MinHash(shingle_words=2, block=16)
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        brute_force.near_duplicates(docs, 2)
    )


def test_handles_threshold_transitive_matches_and_edge_cases(spark, odd_docs):
    words = random_words(7, 40)
    # 20, 16, 13 and 10 shingles: similarities of 80% and 81% meet the threshold; 77% does not.
    chain = [
        (10 + n, " ".join(words[:size])) for n, size in enumerate([24, 20, 17, 14])
    ]
    short_docs = [
        (20, "Two\twords"),
        (21, "two words\n"),
        (22, "words two"),
        (23, "É"),
        (24, "é"),
    ]
    docs = odd_docs.unionByName(
        documents(spark, chain + short_docs), allowMissingColumns=True
    )
    assert collect_multiset(find_near_duplicates(docs)) == Counter(
        [
            *[(1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 99_996, 4, True)],
            *[(5, 56, 5, True), (5, 56, 5, True), (5, 1, 5, True), (6, 56, 5, False)],
            *[(None, 56, None, True), (None, 56, 5, False), (None, 0, None, True)],
            *[
                (10, 20, 10, True),
                (11, 16, 10, False),
                (12, 13, 10, False),
                (13, 10, 13, True),
            ],
            *[(20, 1, 20, True), (21, 1, 20, False), (22, 1, 22, True)],
            *[(23, 1, 23, True), (24, 1, 24, True)],
        ]
    )


def test_deduplication_shuffles_input_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(
            drop_near_duplicates(documents(spark, make_edited_copies(20)))
        )
    plan_above_scan = plan[: plan.index("LocalTableScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_postings_and_links_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_TASK_LINKS", 0)
    docs = make_edited_copies(60)
    with executed_plans(spark) as plans:
        actual = collect_tuples(
            find_near_duplicates(documents(spark, docs), MinHash(shingle_words=2))
        )
    assert sorted(actual) == sorted(brute_force.near_duplicates(docs, 2))
    assert all(
        any(keyword in plan for plan in plans) for keyword in ("posexplode", "lowest")
    )
    assert find_unmeasured_broadcasts(plans) == []


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    minhash = MinHash(shingle_words=1)
    texts = [[f"{n}-{i}" for i in range(50)] for n in range(3000)]
    left, right = (
        minhash.signatures(
            minhash.shingle_sets(pa.array(" ".join(text[span]) for text in texts))
        )
        for span in (slice(45), slice(5, 50))
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.2)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.1)
    assert collisions.min() >= minhash.min_collisions
