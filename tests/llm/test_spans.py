"""Test PII and secret detection against reference regular expressions.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cutbook.llm import queries, secret_scan
from cutbook.llm.personal_data import CORE_RECOGNIZERS, find_personal_data, mask_pii
from cutbook.llm.secret_scan import CORE_RULES, BlobLedger, scan_secrets, update_ledger
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import (
    Stopped,
    executed_plans,
    failing_commits,
    collect_dicts,
    table,
    collect_tuples,
)

FRAGMENTS = [
    *"a@b.c _ @ . - + ( ) = : ' 😀 é 0 25 256 0000255 1.2.3.4 x.y token API_Key ſecret".split(),
    *[
        " ",
        "\n",
        '"',
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "AKIA",
        "Z9" * 8,
        "ab12" * 6,
    ],
]


@pytest.fixture(scope="module")
def jumbled(spark):
    rng = random.Random(4)
    return documents(
        spark, [(n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(600)]
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def get_span_tuples(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_pii_spans_match_brute_force_on_random_text(jumbled):
    rows = collect_dicts(find_personal_data(jumbled, CORE_RECOGNIZERS))
    assert [get_span_tuples(row) for row in rows] == [
        brute_force.personal_data(r["text"]) for r in rows
    ]
    assert len({span["kind"] for row in rows for span in row["spans"]}) == len(
        CORE_RECOGNIZERS
    )


def test_secret_spans_match_brute_force_above_broadcast_limit(
    jumbled, ledger, monkeypatch
):
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_BLOBS", 0)
    rows = collect_dicts(scan_secrets(jumbled, ledger, CORE_RULES))
    assert [get_span_tuples(row) for row in rows] == [
        brute_force.secrets(row["text"]) for row in rows
    ]
    assert len({span["kind"] for row in rows for span in row["spans"]}) == len(
        CORE_RULES
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.secret_findings, brute_force.secrets),
        (queries.personal_data_findings, brute_force.personal_data),
    ],
)
def test_reports_match_brute_force_without_python_udfs(
    spark, sample, corpus, query, expected
):
    def hash_expected_spans(text: str) -> str:
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected(text))
        return hashlib.sha256(serialized_spans.encode()).hexdigest()

    with executed_plans(spark) as plans:
        actual = collect_tuples(query(spark, sample).select("doc_id", "base_sha256"))
    assert sorted(actual) == sorted(
        (doc_id, hash_expected_spans(text)) for doc_id, text in corpus
    )
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "4111 1111 1111 1111": [("card", 0.7)],
        "my VISA is 4111 1111 1111 1111": [("card", 1.0)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.7)],
        "iban GB83WEST12345698765432": [],
        "amex 3782 822463 10005": [("short_card", 0.6)],
        "3782 822463 10005, 123-45-6789, (555) 010-0199": [],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "Teléfono (555) 010-0199": [("local_phone", 0.6)],
        "call +1 (555) 010-0199": [("phone", 0.9)],
    }
    rows = collect_dicts(find_personal_data(documents(spark, enumerate(cases))))
    assert {
        r["text"]: [(s["kind"], s["score"]) for s in r["spans"]] for r in rows
    } == cases


def test_masking_preserves_non_pii_text(spark):
    docs = documents(spark, enumerate(["😀 a@1.2.3.4 é 9.9.9.9", "nothing", "", None]))
    expected = ["😀 ********* é *******", "nothing", "", None]
    assert collect_tuples(mask_pii(docs)) == list(enumerate(expected))


def test_long_runs_and_many_matches_take_linear_time(spark, ledger):
    num_matches = 20_000
    texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "a@b" + ".c" * 10**5,
        "é a@b.c token=abcdef " * num_matches,
    ]
    docs = documents(spark, enumerate(texts))
    span_count = F.size("spans")
    assert collect_tuples(find_personal_data(docs).select(span_count)) == [
        (0,),
        (0,),
        (1,),
        (num_matches,),
    ]
    secret_counts = collect_tuples(
        scan_secrets(docs, ledger).select("doc_id", span_count)
    )
    assert dict(secret_counts) == {0: 1, 1: 1, 2: 0, 3: num_matches}


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, ledger):
    secret = "token = abcdefgh"
    url = "db://user:not-real@host"
    history = [
        ("a.py", 1, secret),
        ("a.py", 2, "clean"),
        ("copy.py", 2, secret),
        ("b.py", 3, url),
    ]
    versions = table(spark, history, "path string, commit int, text string")
    with failing_commits(lambda path: True), pytest.raises(Stopped):
        update_ledger(versions, ledger, CORE_RULES)
    assert update_ledger(versions.where("commit < 3"), ledger, CORE_RULES) == 2
    assert [update_ledger(versions, ledger, CORE_RULES) for _ in range(2)] == [1, 0]

    stricter_rules = (replace(CORE_RULES[0], min_length=9), *CORE_RULES[1:])
    assert (
        scan_secrets(versions, ledger, stricter_rules)
        .where("size(spans) > 0")
        .isEmpty()
    )
    assert sorted(len(scan["rules"]) for scan in collect_dicts(ledger.read())) == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    actual = {
        (r["path"], r["commit"]): get_span_tuples(r)
        for r in collect_dicts(scan_secrets(versions, ledger))
    }
    assert actual == {
        ("a.py", 1): [("assign", 0, 16)],
        ("a.py", 2): [],
        ("copy.py", 2): [("assign", 0, 16)],
        ("b.py", 3): [("url_password", 2, 19)],
    }


def test_edge_case_rows_and_empty_input_have_no_spans(odd_docs, no_docs, ledger):
    for find_spans in (find_personal_data, lambda docs: scan_secrets(docs, ledger)):
        assert find_spans(no_docs).isEmpty()
        result_df = find_spans(odd_docs)
        assert sorted(result_df.columns) == sorted(odd_docs.columns)
        assert collect_tuples(result_df.select("spans")) == [([],)] * len(
            EDGE_CASE_ROWS
        )
