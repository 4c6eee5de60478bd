"""Test winnowing-based line deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from cutbook.llm import queries
from cutbook.llm.line_dedup import WinnowingConfig, dedup_lines, find_repeated_runs
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, REPEATED, documents, random_text
from tests.support import collect_multiset, executed_plans, collect_tuples


@pytest.mark.parametrize("rule", [(3, 100), (4, 45), (1, 100)])
def test_repetitive_documents_match_reference(spark, rule):
    rng = random.Random(6)
    lines = [
        random_text(n, size) for n, size in enumerate([1, 1, 2, 2, 3, 5, 6, 9, 12, 25])
    ]
    lines += ["", " \r", f" {lines[0]}\r"]
    docs = [(n, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for n in range(200)]
    result_df = dedup_lines(
        documents(spark, rng.sample(docs, len(docs))), WinnowingConfig(*rule)
    )
    expected = brute_force.remove_repeated_runs(docs, *rule)
    assert dict(collect_tuples(result_df.select("doc_id", "text"))) == expected


def test_sample_matches_reference_without_python_udfs(spark, sample, corpus):
    with executed_plans(spark) as plans:
        actual = collect_tuples(
            queries.deduplicated_lines(spark, sample).select("doc_id", "text")
        )
    assert dict(actual) == brute_force.remove_repeated_runs(corpus) != dict(corpus)
    assert not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Pandas")
    )


def test_match_reports_line_range_and_source_id(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb\nz")])
    runs_df = find_repeated_runs(docs_df).select(
        "key.doc_id", "start", "end", "source_id"
    )
    assert collect_tuples(runs_df) == [(2, 1, 5, 1)]


def test_removes_only_later_duplicates_from_edge_case_rows(spark, odd_docs, no_docs):
    repeated_lines_df = documents(spark, [(7, "again\n" * 20_000 + "end")])
    result_df = dedup_lines(
        odd_docs.unionByName(repeated_lines_df, allowMissingColumns=True)
    )
    duplicates = [(6, REPEATED), (None, REPEATED)]
    expected = [
        (row[0], "", 1) if row in duplicates else (*row, 0) for row in EDGE_CASE_ROWS
    ]
    assert collect_multiset(result_df.drop("n_lines")) == Counter(
        [*expected, (7, "again\nend", 19_999)]
    )
    assert dedup_lines(no_docs).isEmpty()
