"""Test chunking against a byte-by-byte reference, and containment scores on edited text."""

import pytest
from pyspark.sql import functions as F

from cutbook.llm.fingerprints import (
    Chunker,
    fingerprint_to_hex,
    containment,
    with_fingerprint,
)
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, documents, random_text
from tests.support import table, collect_tuples


@pytest.mark.parametrize("sizes", [(16, 32, 128), (40, 256, 300)])
def test_chunks_match_sequential_reference(spark, sizes):
    texts = [random_text(seed, 7 * seed, "abé中😀") for seed in range(30)] + [
        "a" * 1000,
        "xyz" * 300,
    ]
    digests_df = documents(spark, enumerate(texts)).select(
        Chunker(*sizes).digests(F.col("text"))
    )
    pairs = {
        pair
        for text, (digests,) in zip(texts, collect_tuples(digests_df), strict=True)
        for pair in zip(brute_force.chunk_text(text, *sizes), digests, strict=True)
    }
    assert all(digest & 0xFFFF == len(chunk) for chunk, digest in pairs)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_containment_is_shift_resistant_and_size_weighted(spark):
    text = random_text(1, 2000)
    other = random_text(2, 2000)
    cases = [
        (text, text, 1),
        (text, f"{other} {text[:5000]}!{text[5000:]}", 0.99),
        (text, text[: len(text) // 4], 0.25),
        (text, other, 0),
        ("", None, 1),
        ("", text, 0),
        (text, "", 0),
    ]
    pairs_df = table(spark, [case[:2] for case in cases], "a string, b string")
    scores_df = pairs_df.select(
        containment(*(Chunker().fingerprint(pairs_df[name]) for name in "ab"))
    )
    assert [s for (s,) in collect_tuples(scores_df)] == pytest.approx(
        [case[2] for case in cases], abs=0.02
    )


def test_fingerprints_match_iff_texts_match(odd_docs, no_docs):
    rows = collect_tuples(
        with_fingerprint(odd_docs).select(
            "text", fingerprint_to_hex(F.col("fingerprint"))
        )
    )
    distinct = {(text or "", fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and dict(distinct)[""] == ""
    assert len(distinct) == len(dict(distinct)) == len(set(dict(distinct).values()))
    assert with_fingerprint(no_docs).isEmpty()


@pytest.mark.parametrize("sizes", [(8, 32, 128), (16, 48, 128), (16, 32, 1 << 16)])
def test_rejects_invalid_chunk_sizes(sizes):
    with pytest.raises(ValueError):
        Chunker(*sizes)
