"""Numpy building blocks for the work that a task does on a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this size, which bounds memory and suits the CPU's cache.
SLICE_BYTES = 1 << 18


class RaggedArray(NamedTuple):
    """Rows of different sizes, end to end: row i is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        return cls.of_sizes(
            lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        )

    @classmethod
    def of_parts(cls, parts: list[RaggedArray]) -> RaggedArray:
        values = np.concatenate([part.values for part in parts])
        return cls.of_sizes(values, np.concatenate([part.sizes for part in parts]))

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.rows), self.sizes)

    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return concat_ranges(0, self.sizes)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.offsets[rows], sizes)], sizes
        )

    def where(self, keep: np.ndarray) -> RaggedArray:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Fold `values`, which are laid out like this array's, row by row. An empty row gives 0."""
        filled = self.sizes > 0
        result = np.zeros((self.rows, *values.shape[1:]), values.dtype)
        result[filled] = operation.reduceat(values, self.offsets[:-1][filled])
        return result

    def sums(self, values: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, values)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each row, whose values must fit in 32 bits."""
        placed = (self.places() + 1 << 32) + self.values
        return splitmix64(self.sums(splitmix64(placed.view(np.uint64))))

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Each row's bytes."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), self.rows, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """`arange(start, start + size)` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def iter_slice_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of rows, each within `limit` but for its last row."""
    cuts = np.flatnonzero(np.diff(offsets[:-1] // limit)) + 1
    return pairwise([0, *cuts.tolist(), len(offsets) - 1])


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about `limit` bytes, with nulls made empty."""
    texts = texts.fill_null("")
    return (
        texts[first:end]
        for first, end in iter_slice_bounds(to_utf8_bytes(texts).offsets, limit)
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of texts that are not null, without a copy."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def to_code_points(texts: list[str]) -> RaggedArray:
    """The characters of each text, as numbers."""
    values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return RaggedArray.of_sizes(
        values, np.fromiter(map(len, texts), np.int64, len(texts))
    )


def map_code_points(points: np.ndarray, rule: Callable[[str], int]) -> np.ndarray:
    """Apply `rule` to every character, calling it once for each distinct one."""
    counts = np.bincount(points)
    table = np.zeros(len(counts), np.uint32)
    present = np.flatnonzero(counts)
    table[present] = [rule(chr(point)) for point in present]
    return table.take(points)


def is_letter(character: str) -> bool:
    """Whether this is a letter, or a mark such as the vowel signs of Indic scripts."""
    return unicodedata.category(character)[0] in "LM"


def mark_word_starts(texts: RaggedArray, inside: np.ndarray) -> np.ndarray:
    """Mark the first value of each word, a word being a run of values marked `inside` one text."""
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = texts.offsets[:-1][texts.sizes > 0]
    starts[heads] = inside[heads]
    return starts


def split_words(
    texts: RaggedArray, inside: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """All words as rows, and the offsets of each text's words among them."""
    starts = mark_word_starts(texts, inside)
    values = texts.values[inside]
    words = RaggedArray(values, np.append(np.flatnonzero(starts[inside]), len(values)))
    return words, np.searchsorted(np.flatnonzero(starts), texts.offsets)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct values: each value's number, and a position of each number."""
    encoded = pa.array(values).dictionary_encode()
    numbers = encoded.indices.to_numpy()
    examples = np.empty(len(encoded.dictionary), np.int64)
    examples[numbers] = np.arange(len(numbers))
    return numbers, examples


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
