"""Document fingerprints based on content-defined chunking (Xia et al., "FastCDC", 2016).

A rolling gear hash is computed over the UTF-8 bytes, and a chunk ends where its top bits are zero.
Boundaries therefore depend only on nearby bytes, and an insertion changes only the surrounding
chunks. Chunk sizes are normalised: ending a short chunk requires more zero bits than a long one.

A fingerprint is the sorted set of a text's chunk digests. Each digest is a long with a 48-bit hash
and the chunk size in its low 16 bits, so fingerprints can be compared without a Python UDF.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.llm.arrays import RaggedArray, splitmix64, to_utf8_bytes
from cutbook.llm.batches import map_texts

# One pseudorandom number per byte value. A byte drops out of the 16-bit hash after 16 shifts.
GEAR_TABLE = (splitmix64(np.arange(1, 257, dtype=np.uint64)) >> 48).astype(np.uint16)
WINDOW_BYTES = 16

_SIZE_MASK = 0xFFFF


@dataclass(frozen=True)
class Chunker:
    """FastCDC chunker. Sizes are in bytes (small suits short text); `usual` is a power of two."""

    least: int = 16
    usual: int = 32
    most: int = 128

    def __post_init__(self) -> None:
        if not WINDOW_BYTES <= self.least <= self.usual <= min(self.most, 1 << 14):
            raise ValueError(
                f"sizes must rise from least to most, within {WINDOW_BYTES} and {1 << 14}"
            )
        if self.usual.bit_count() != 1 or self.most > _SIZE_MASK:
            raise ValueError(
                f"usual must be a power of two, and most {_SIZE_MASK} at most"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the sorted, distinct chunk digests, or an empty array for null or empty text."""
        return F.sort_array(F.array_distinct(self.digests(text)))

    def digests(self, text: Column) -> Column:
        """Return the digest of each chunk, in text order."""
        return map_texts(text, self._digests, "array<bigint>")

    def boundaries(self, texts: RaggedArray) -> np.ndarray:
        """Return the chunk offsets for all texts. Chunks never cross text boundaries."""
        rolling_hash = GEAR_TABLE.take(texts.values)
        for stride in (1, 2, 4, 8):
            rolling_hash[stride:] += rolling_hash[:-stride] << stride
        target_bits = self.usual.bit_length() - 1
        strict_matches, loose_matches = (
            (rolling_hash >> WINDOW_BYTES - n == 0).tobytes()
            for n in (target_bits + 1, target_bits - 2)
        )
        min_size = self.least
        target_size = self.usual
        max_size = self.most
        offsets, start = [0], 0
        for end in texts.offsets[1:].tolist():
            while start < end:
                boundary = (
                    strict_matches.find(
                        1, start + min_size - 1, start + target_size - 1
                    )
                    + 1
                    or loose_matches.find(1, start + target_size - 1, start + max_size)
                    + 1
                    or start + max_size
                )
                offsets.append(start := boundary if boundary < end else end)
        return np.array(offsets)

    def _digests(self, texts: pa.Array) -> pa.Array:
        text_bytes = to_utf8_bytes(texts)
        chunks = RaggedArray(text_bytes.values, self.boundaries(text_bytes))
        digests = chunks.hashes().view(np.int64) & ~_SIZE_MASK | chunks.sizes
        return RaggedArray(
            digests, np.searchsorted(chunks.offsets, text_bytes.offsets)
        ).to_lists()


def with_fingerprint(docs_df: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Add `fingerprint` to every row, including duplicates. Equal texts get equal fingerprints."""
    return docs_df.drop("fingerprint").withColumn(
        "fingerprint", chunker.fingerprint(F.col("text"))
    )


def covered_bytes(digests: Column) -> Column:
    """Sum the chunk sizes, in bytes, encoded in an array of digests."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        digests, zero, lambda total, digest: total + digest.bitwiseAND(_SIZE_MASK)
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the size-weighted fraction of distinct chunks in `fingerprint` also in `other`.

    An empty text is considered contained only in another empty text.
    """
    shared_bytes = covered_bytes(F.array_intersect(fingerprint, other))
    ratio = F.try_divide(shared_bytes, covered_bytes(fingerprint))
    return F.coalesce(ratio, (F.size(other) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    return F.lower(
        F.array_join(F.transform(fingerprint, lambda d: F.lpad(F.hex(d), 16, "0")), "")
    )
