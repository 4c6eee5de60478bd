"""Test that sequence packing preserves every token and adds little padding."""

import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from cutbook.llm import queries, tokens
from cutbook.llm.packing import (
    balance_windows,
    fill_windows,
    explode_pieces,
    pack_sequences,
)
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import collect_multiset, collect_dicts


@pytest.fixture(scope="module")
def packer():
    return queries.build_packer()


def reference_token_ids(tokenizer_json: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_round_trip(sequences, docs, packer) -> None:
    """Assert that pieces are contiguous in each sequence and reconstruct every document."""
    pieces = collect_dicts(explode_pieces(sequences))
    next_offsets = Counter()
    rebuilt = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == next_offsets[piece["sequence_id"]]
        next_offsets[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = rebuilt[piece["doc_id"], piece["doc_tokens"]]
        assert piece["start"] == len(ids)
        ids += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = zip(
        docs,
        reference_token_ids(packer.tokenizer, [text for _, text in docs]),
        strict=True,
    )
    assert rebuilt == {
        (doc_id, len(ids) + 1): [*ids, 1] for (doc_id, _), ids in expected
    }
    assert max(next_offsets.values()) <= packer.capacity


@pytest.mark.parametrize(
    "normalizer", [None, normalizers.Strip()], ids=["by word", "as a whole"]
)
def test_encoder_matches_reference_tokenizer(packer, monkeypatch, normalizer):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 2000)
    tokenizer = Tokenizer.from_str(packer.tokenizer)
    rng = random.Random(5)
    tokenizer.normalizer = normalizer
    fragments = [
        *"    \n\n\t\r\x00\x1f\x7f\x85\xa0 　.'é中😀7",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
        for _ in range(6)
    ]
    batches += [[None, ""], [" "], batches[-1], batches[-1]]
    encoder = tokens.Encoder(tokenizer.to_str())
    encoded = [
        encoder.encode(pa.array(texts, pa.string())).to_lists() for texts in batches
    ]
    assert pa.concat_arrays(encoded).to_pylist() == reference_token_ids(
        tokenizer.to_str(), sum(batches, [])
    )


@pytest.mark.parametrize(("count", "totals"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_largest_differencing_matches_known_partitions(count, totals):
    assert [total for total, _ in balance_windows([8, 7, 6, 5, 4], count)] == totals


def test_adds_windows_before_splitting_documents():
    assert len(fill_windows([8, 7, 6, 5, 4], capacity=15, max_padding=1)) == 3


def test_splits_poorly_fitting_documents_to_reduce_padding():
    windows = fill_windows([1100] * 500, capacity=2048, max_padding=0.01)
    assert 1100 * 500 / (2048 * len(windows)) > 0.985


def test_multi_pool_packing_is_lossless_and_independent_of_partitioning(
    spark, corpus, packer
):
    small_pool_packer = replace(packer, pool_bytes=1 << 20)
    docs = documents(spark, corpus)
    sequences = pack_sequences(docs, small_pool_packer).cache()
    assert_round_trip(sequences, corpus, small_pool_packer)
    assert sequences.selectExpr("avg(n_tokens) / 2048").first()[0] > 0.99
    repartitioned = pack_sequences(docs.repartition(7), small_pool_packer)
    assert collect_multiset(explode_pieces(sequences)) == collect_multiset(
        explode_pieces(repartitioned)
    )


def test_packs_each_edge_case_row_once(odd_docs, no_docs, packer):
    assert_round_trip(pack_sequences(odd_docs, packer), EDGE_CASE_ROWS, packer)
    assert pack_sequences(no_docs, packer).isEmpty()


@pytest.mark.parametrize(("count", "stored"), [(4, [1] * 4), (3, [1] * 3 + [0] * 2045)])
def test_pads_sequence_unless_length_is_power_of_two(spark, packer, count, stored):
    (sequence,) = collect_dicts(
        pack_sequences(documents(spark, [(n, "") for n in range(count)]), packer)
    )
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == stored
