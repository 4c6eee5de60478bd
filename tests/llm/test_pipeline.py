"""Test that each corpus pipeline stage removes exactly the content it targets."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cutbook.scratch import write_through
from tests.llm.texts import EDGE_CASE_ROWS, REPEATED, UNNAMED, random_text
from tests.support import (
    collect_multiset,
    executed_plans,
    collect_dicts,
    find_unmeasured_broadcasts,
)

# The toxic term and the benchmark item are synthetic test data.
INSULT = "grumblewit"
ITEM = random_text(8000, 30)
PASSAGE = random_text(8001, 55)
CLEAN_DOCS = {n: random_text(9000 + n, 80) for n in range(150)}
TOXIC_DOCS = {
    n: f"{random_text(9000 + n, 40)} {INSULT} {random_text(n + 7000, 40)}"
    for n in range(200, 250)
}
INJECTED_DOCS = {
    300: CLEAN_DOCS[0],
    301: f"{CLEAN_DOCS[1]} with a tail",
    302: f"{random_text(8002, 40)} {ITEM.upper()}",
    303: f"{random_text(8003, 40)}\n{PASSAGE}",
    304: f"{PASSAGE}\n{random_text(8004, 40)}",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    tables = {
        "documents": [
            {"doc_id": n, "text": t, "n_chars": len(t)} for n, t in texts.items()
        ],
        "labels": [
            {"doc_id": n, "toxic": int(n in TOXIC_DOCS)}
            for n in CLEAN_DOCS | TOXIC_DOCS
        ],
        "benchmark": [{"item_id": 1, "text": ITEM}, {"item_id": 2, "text": UNNAMED}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_injected_cases_are_removed_by_expected_stage(spark, folder, monkeypatch):
    outputs = []

    def write_and_capture(docs):
        written_df = write_through(docs)
        outputs.append({row["doc_id"]: row for row in collect_dicts(written_df)})
        return written_df

    monkeypatch.setattr(corpus_pipeline, "write_through", write_and_capture)
    pieces = collect_dicts(corpus_pipeline.run(spark, folder))
    inputs = [CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS, *outputs[:-1]]
    dropped = [
        before.keys() - after.keys()
        for before, after in zip(inputs, outputs, strict=True)
    ]
    assert dropped == [set(TOXIC_DOCS), {300}, {301}, {302}]
    assert outputs[-1][304] == {
        "doc_id": 304,
        "text": (remainder := random_text(8004, 40)),
        "n_chars": len(remainder),
    }
    assert {
        n: row["text"] for n, row in outputs[-1].items() if n in CLEAN_DOCS
    } == CLEAN_DOCS
    assert {piece["doc_id"] for piece in pieces} == outputs[-1].keys()


def test_near_dedup_broadcasts_only_size_checked_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with executed_plans(spark) as plans:
        deduped = collect_dicts(
            corpus_pipeline.remove_near_duplicates(spark, docs, folder)
        )
    assert sorted(row["doc_id"] for row in deduped) == [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        302,
        303,
        304,
    ]
    assert any("posexplode" in plan for plan in plans)
    assert find_unmeasured_broadcasts(plans) == []


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("line_dedup", [(6, REPEATED), (None, REPEATED)]),
        ("near_dedup", [(5, REPEATED), (6, REPEATED), (None, REPEATED)]),
        ("decontamination", [(None, UNNAMED)]),
    ],
)
def test_stage_preserves_edge_case_rows_and_extra_columns(
    spark, folder, odd_docs, name, dropped
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, folder)
    extra_values = (7,) * (len(odd_docs.columns) - 2)
    expected = Counter(EDGE_CASE_ROWS) - Counter(dropped)
    assert result_df.dtypes == odd_docs.dtypes
    assert collect_multiset(result_df) == Counter(
        row + extra_values for row in expected.elements()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, no_docs, name, stage):
    assert stage(spark, no_docs, folder).isEmpty()
