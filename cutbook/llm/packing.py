"""Pack tokenized documents into training sequences using multiway number partitioning.

Documents are hash-partitioned into pools, which mixes sources and bounds the work per task. Each
pool is tokenized and packed in the same task, so text is shuffled once and tokens are never
shuffled. The output is independent of input partitioning and deterministic across task retries.

Full windows are split off the start of long documents. The remaining pieces are balanced across
windows of near-equal size with the largest differencing method (Karmarkar and Karp, 1982).
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.llm.arrays import RaggedArray, sizes_to_offsets
from cutbook.llm.batches import rebatch_by_group
from cutbook.llm.corpus import text_or_empty
from cutbook.llm.tokens import Encoder

# Per-document overhead added to the text size, to limit the number of tiny documents in a pool.
_DOCUMENT_BYTES = 512
# The encoder speeds up as it caches words, so each task packs several pools.
_POOLS_PER_TASK = 16
_WINDOWS_PER_BATCH = 128
# Fractions of the pieces to split, tried in order, and the piece size at which splitting stops.
_SPLIT_FRACTIONS = (0, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)
_SMALL_PIECE_TOKENS = 16


class Piece(NamedTuple):
    """A slice of `length` tokens at token offset `start` of the document at pool index `doc`."""

    doc: int
    start: int
    length: int


@dataclass(frozen=True)
class Packer:
    """Sequence packer and its settings. `tokenizer` is the content of a `tokenizers` JSON file.

    Documents are split more than their length requires only when padding would otherwise exceed
    `max_padding`. Each pool holds about `pool_bytes` of text and may waste one additional window.
    """

    tokenizer: str
    capacity: int = 2048
    separator_id: int = 1
    padding_id: int = 0
    max_padding: float = 0.005
    pool_bytes: int = 8 << 20

    def pack_pools(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield packed sequences for each pool in a partition. Input rows must be sorted."""
        encoder = None
        for batch, offsets in rebatch_by_group(batches, "pool"):
            encoder = encoder or Encoder(self.tokenizer)
            for start, end in pairwise(offsets):
                yield from self._pack_pool(batch[start:end], encoder)

    def _pack_pool(
        self, docs: pa.RecordBatch, encoder: Encoder
    ) -> Iterator[pa.RecordBatch]:
        token_ids = encoder.encode(docs["text"])
        with_separators = np.insert(
            token_ids.values, token_ids.offsets[1:], self.separator_id
        )
        token_ids = RaggedArray.of_sizes(with_separators, token_ids.sizes + 1)
        windows = fill_windows(
            token_ids.sizes.tolist(), self.capacity, self.max_padding
        )
        base_id = docs["pool"][0].as_py() << 32
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_windows = windows[start : start + _WINDOWS_PER_BATCH]
            yield self._sequences(
                batch_windows, base_id + start, token_ids, docs["doc_id"]
            )

    def _sequences(
        self,
        windows: list[list[Piece]],
        base_id: int,
        token_ids: RaggedArray,
        doc_ids: pa.Array,
    ) -> pa.RecordBatch:
        doc_indices, starts, lengths = np.array(
            [piece for window in windows for piece in window]
        ).T
        layout = RaggedArray.of_sizes(
            lengths, np.array([len(window) for window in windows])
        )
        window_indices = layout.owners()
        n_tokens = layout.sums(lengths)
        offsets = (
            sizes_to_offsets(lengths)[:-1] - sizes_to_offsets(n_tokens)[window_indices]
        )
        padded_sizes = np.where(n_tokens & n_tokens - 1 == 0, n_tokens, self.capacity)
        packed = RaggedArray.of_sizes(
            np.full(padded_sizes.sum(), self.padding_id, "<u4"), padded_sizes
        )
        copy_offsets = np.column_stack(
            [
                packed.offsets[window_indices] + offsets,
                token_ids.offsets[doc_indices] + starts,
            ]
        )
        for (target, source), length in zip(
            copy_offsets.tolist(), lengths.tolist(), strict=True
        ):
            packed.values[target : target + length] = token_ids.values[
                source : source + length
            ]
        pieces = pa.StructArray.from_arrays(
            [
                doc_ids.take(doc_indices),
                starts,
                lengths,
                token_ids.sizes[doc_indices],
                offsets,
            ],
            ["doc_id", "start", "length", "doc_tokens", "offset"],
        )
        columns = {
            "sequence_id": base_id + np.arange(len(windows)),
            "n_tokens": n_tokens,
            "ids": packed.to_binary(),
            "pieces": pa.ListArray.from_arrays(layout.offsets.astype(np.int32), pieces),
        }
        return pa.record_batch(columns)


def pack_sequences(docs: DataFrame, packer: Packer) -> DataFrame:
    """Return one row per packed sequence, with `sequence_id`, `n_tokens`, `ids` and `pieces`.

    `ids` holds little-endian 32-bit token ids, padded to the capacity unless `n_tokens` is a power
    of two. A piece has `doc_id`, its `start` in the document, `length`, `doc_tokens` and its
    `offset` in the sequence. Sequence ids are unique, but not consecutive.

    A separator is appended to each document, so null or empty text yields only the separator.
    Each token belongs to exactly one piece. Rows are deduplicated, and null ids are packed normally.
    """
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    (total_bytes,) = texts_df.agg(
        F.sum(F.octet_length("text") + _DOCUMENT_BYTES)
    ).first()
    n_pools = math.ceil((total_bytes or 1) / packer.pool_bytes)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_pools, parallelism), math.ceil(n_pools / _POOLS_PER_TASK))
    hashed_df = texts_df.withColumn("draw", F.xxhash64("doc_id", "text"))
    pooled_df = hashed_df.select(
        F.pmod("draw", n_pools).alias("pool"), "draw", "doc_id", "text"
    )
    pooled_df = pooled_df.repartition(n_partitions, "pool").dropDuplicates(
        ["pool", "draw", "doc_id"]
    )
    piece_schema = (
        f"doc_id: {texts_df.schema['doc_id'].dataType.simpleString()}, "
        "start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    )
    return pooled_df.sortWithinPartitions("pool", "draw", "doc_id").mapInArrow(
        packer.pack_pools,
        f"sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<{piece_schema}>>",
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its slice of `ids`."""
    pieces_df = sequences_df.select("sequence_id", "ids", F.inline("pieces"))
    token_ids = F.substring("ids", F.col("offset") * 4 + 1, F.col("length") * 4).alias(
        "ids"
    )
    return pieces_df.select(
        "doc_id", "start", "length", token_ids, "doc_tokens", "sequence_id", "offset"
    )


def fill_windows(
    doc_lengths: list[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack documents of the given lengths into windows and return each window's pieces."""
    full_windows, remainders = [], []
    for doc, length in enumerate(doc_lengths):
        tail_length = length % capacity
        full_windows += (
            [Piece(doc, start, capacity)]
            for start in range(0, length - tail_length, capacity)
        )
        remainders += (
            [Piece(doc, length - tail_length, tail_length)] if tail_length else []
        )
    # Prefer splitting the tails of documents that have already been split.
    remainders.sort(key=lambda piece: (piece.start == 0, -piece.length))
    min_windows = math.ceil(sum(piece.length for piece in remainders) / capacity)
    max_windows = min_windows + int(max_padding * (min_windows + len(full_windows)))
    for fraction in _SPLIT_FRACTIONS:
        n_split = math.ceil(fraction * len(remainders))
        pieces = [
            part for piece in remainders[:n_split] for part in _split_by_halving(piece)
        ] + remainders[n_split:]
        sizes = [piece.length for piece in pieces]
        windows = _balance_within_capacity(
            sizes, capacity, max_windows if fraction < 1 else math.inf
        )
        if windows is not None:
            break
    return full_windows + [
        _merge_adjacent_pieces([pieces[index] for index in window])
        for window in windows
    ]


def balance_windows(sizes: list[int], n_windows: int) -> list[tuple[int, list[int]]]:
    """Balance items across at most `n_windows` windows; return (total size, item indices) for each.

    Each item starts as a partition with a single non-empty window. The two partitions with the
    largest spread between their largest and smallest window are merged, pairing largest with
    smallest, until one remains. A partition stores only its non-empty windows, smallest first.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, larger), (_, _, smaller) = heapq.heappop(heap), heapq.heappop(heap)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        n_pairs = max(0, len(larger) + len(smaller) - n_windows)
        pairs = zip(larger[:n_pairs], reversed(smaller[:n_pairs]), strict=True)
        merged = [(left[0] + right[0], left[1] + right[1]) for left, right in pairs]
        del larger[:n_pairs]
        for window in merged + smaller[n_pairs:]:
            insort(larger, window)
        spread = larger[-1][0] - (larger[0][0] if len(larger) == n_windows else 0)
        heapq.heappush(heap, (-spread, index, larger))
    return heap[0][2] if heap else []


def _balance_within_capacity(
    sizes: list[int], capacity: int, max_windows: float
) -> list[list[int]] | None:
    """Balance items, adding windows until none overflows. Return None if `max_windows` is exceeded."""
    n_windows = math.ceil(sum(sizes) / capacity)
    while n_windows <= max_windows:
        windows = balance_windows(sizes, n_windows)
        overflow = windows[-1][0] - capacity if windows else 0
        if overflow <= 0:
            return [indices for _, indices in windows]
        n_windows += math.ceil(n_windows * overflow / capacity)
    return None


def _split_by_halving(piece: Piece) -> Iterator[Piece]:
    """Split a piece into a half, a quarter and so on, so the parts can fill gaps of any size."""
    doc, start, length = piece
    while length > _SMALL_PIECE_TOKENS:
        half = length - length // 2
        yield Piece(doc, start, half)
        start, length = start + half, length - half
    yield Piece(doc, start, length)


def _merge_adjacent_pieces(pieces: list[Piece]) -> list[Piece]:
    """Sort a window's pieces in document order and merge contiguous ones."""
    merged: list[Piece] = []
    for piece in sorted(pieces):
        if merged and piece[:2] == (
            merged[-1].doc,
            merged[-1].start + merged[-1].length,
        ):
            merged[-1] = merged[-1]._replace(length=merged[-1].length + piece.length)
        else:
            merged.append(piece)
    return merged
