"""Group near-duplicate documents using an inverted index on MinHash signature coordinates.

1. Documents are deduplicated by shingle set.
2. Each is indexed under every (coordinate, value) pair of its signature. Two documents collide on a
   coordinate with probability equal to their Jaccard similarity.
3. A pair needs t collisions out of k, so it shares one of the k - t + 1 shortest posting lists of
   either document. Only this prefix is merged. The long lists are skipped: a posting carries one
   byte per coordinate, from which all of a pair's collisions are counted (Li, Lu and Lu, 2008).
4. Pairs with at least t collisions form candidate groups (neighbourhoods). Only their texts are
   fetched, and the pairs within each group are verified on their full shingle sets.

Steps 3 and 4 never materialize all pairs of a posting list or candidate group; see `linking`. Every
join is a shuffle join, unless one side has been measured and is small enough to broadcast.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutbook.llm.arrays import (
    RaggedArray,
    factorize,
    splitmix64,
    concat_ranges,
    iter_text_slices,
    split_words,
    to_utf8_bytes,
)
from cutbook.llm.batches import map_texts
from cutbook.llm.corpus import (
    broadcast_keys_if_small,
    document_key,
    text_or_empty,
    with_key,
)
from cutbook.llm.linking import connect_within_groups
from cutbook.operators.joins import broadcast_if_small, lookup_join, shuffle_lookup_join
from cutbook.scratch import write_through

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# A text uses one unit of block capacity per this many bytes, capped at a full block.
_PLACE_BYTES = 1 << 14

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Match documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Words are split on ASCII whitespace, with A to Z lower-cased. A shingle is `shingle_words`
    consecutive words, or all words of a shorter text, stored as a 64-bit hash. `miss_chance` bounds
    the false negative probability for a pair exactly at the threshold; it is far lower for more
    similar pairs. `block` is the approximate number of documents a task compares pairwise.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6
    block: int = 256

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that satisfies `miss_chance`, from the binomial CDF."""
        k, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        threshold = sum(probability <= self.miss_chance for probability in cdf)
        if not threshold:
            raise ValueError(f"{k} coordinates are too few for a similarity of {p}")
        return threshold

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct shingles of each text."""
        chunks = [self._shingle_slice(chunk) for chunk in iter_text_slices(texts)]
        values, sizes = zip(
            *((chunk.values, chunk.sizes) for chunk in chunks), strict=True
        )
        return RaggedArray.of_sizes(np.concatenate(values), np.concatenate(sizes))

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Compute each set's signature: a 32-bit hash of the minimum shingle per permutation."""
        multipliers = (
            splitmix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        )
        min_hashes = [
            sets.reduce(np.minimum, sets.values * multiplier)
            for multiplier in multipliers
        ]
        return (splitmix64(np.column_stack(min_hashes)) >> 32).astype(np.uint32)

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest, signature and sketch.

        The sketch holds one byte per signature coordinate.
        """
        sets = self.shingle_sets(texts)
        signatures = self.signatures(sets)
        digests = np.column_stack(
            [sets.sums(sets.values), sets.sums(splitmix64(sets.values))]
        )
        columns = {
            "n_shingles": pa.array(sets.sizes),
            "digest": _matrix_to_ragged(digests).to_binary(),
            "signature": _matrix_to_ragged(signatures.view(np.int32)).to_lists(),
            "sketch": _matrix_to_ragged(signatures.astype(np.uint8)).to_binary(),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def collide(self, sketches: pa.Array) -> PairPredicate:
        """Return a predicate that tests pairs of sketches against the collision threshold.

        Comparing single bytes can overcount collisions, but never undercounts them.
        """
        return self._colliding(
            to_utf8_bytes(sketches).values.reshape(-1, self.coordinates)
        )

    def resemble(self, texts: pa.Array) -> PairPredicate:
        """Return a predicate that filters pairs by collisions, then by exact Jaccard similarity.

        The predicate expects pairs sorted by their left index.
        """
        sets = self.shingle_sets(texts)
        has_enough_collisions = self._colliding(self.signatures(sets))
        sizes = sets.sizes
        shingle_ids, unique_indices = factorize(sets.values)
        id_sets = RaggedArray(shingle_ids, sets.offsets)
        in_left_set = np.zeros(len(unique_indices), np.int32)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.zeros(len(left), np.int64)
            candidates = np.flatnonzero(has_enough_collisions(left, right))
            pairs_by_left = np.split(
                candidates, np.flatnonzero(np.diff(left[candidates])) + 1
            )
            for pairs in filter(len, pairs_by_left):
                left_set = id_sets.take(left[pairs[:1]]).values
                right_sets = id_sets.take(right[pairs])
                in_left_set[left_set] = 1
                overlap[pairs] = right_sets.sums(in_left_set[right_sets.values])
                in_left_set[left_set] = 0
            return 100 * overlap >= self.min_percent * (
                sizes[left] + sizes[right] - overlap
            )

        return is_similar

    def _colliding(self, signatures: np.ndarray) -> PairPredicate:
        threshold = self.min_collisions
        return (
            lambda left, right: (signatures[left] == signatures[right]).sum(axis=1)
            >= threshold
        )

    def _shingle_slice(self, texts: pa.Array) -> RaggedArray:
        data = to_utf8_bytes(texts)
        lowercased = RaggedArray(_LOWER_CASE.take(data.values), data.offsets)
        words, offsets = split_words(lowercased, _IS_WORD_BYTE.take(data.values))
        hashes, n_words = words.hashes(), np.diff(offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = concat_ranges(offsets[:-1], counts)
        ends = np.repeat(offsets[1:], counts)
        values = np.zeros(len(starts), np.uint64)
        for word_indices in (starts + step for step in range(self.shingle_words)):
            values = np.where(
                word_indices < ends,
                splitmix64(values + hashes.take(word_indices, mode="clip")),
                values,
            )
        shingles = RaggedArray.of_sizes(values, counts)
        distinct_mask = np.zeros(len(values), bool)
        distinct_mask[factorize(values + shingles.owners().view(np.uint64))[1]] = True
        return shingles.where(distinct_mask)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    A component is a set of transitively matching documents. Its first document is marked `kept` and
    provides the component ID, which is null only if none of its documents has an ID. A null text or
    one without words matches nothing. Duplicate rows get the same result.
    """
    return _with_canonical_key(docs, minhash).select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one unchanged row per component, also removing exact duplicate rows."""
    canonical_keys = (
        _with_canonical_key(docs, minhash)
        .where(F.col("key") == F.col("first"))
        .select("key")
    )
    # Cast to the exact type of the stored keys so that the window and the join share one shuffle.
    rows = with_key(docs).withColumn(
        "key", F.col("key").cast(canonical_keys.schema["key"].dataType)
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    deduplicated = rows.withColumn("copy", row_number).where(F.col("copy") == 1)
    return deduplicated.join(canonical_keys.distinct().hint("merge"), "key").select(
        "row.*"
    )


def _with_canonical_key(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its component's minimum key as `first`."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    fields = "n_shingles: bigint, digest: binary, signature: array<int>, sketch: binary"
    features = map_texts(F.col("text"), minhash.describe, f"struct<{fields}>")
    rows = write_through(
        texts.select("key", features.alias("set")).select("key", "set.*")
    )

    sets = rows.where(F.col("n_shingles") > 0).groupBy("digest")
    sets = sets.agg(
        F.min("key").alias("key"),
        *(F.first(name).alias(name) for name in ("signature", "sketch")),
    )
    # Materialize the node IDs before use so that a task retry cannot change them.
    sets = write_through(sets.withColumn("node", F.monotonically_increasing_id()))
    candidate_roots = connect_within_groups(
        _build_prefix_postings(sets, minhash), minhash.collide, minhash.block
    )
    candidates = _get_neighbourhood_members(candidate_roots, sets, texts, minhash.block)
    verified_roots = connect_within_groups(candidates, minhash.resemble, minhash.block)

    components = sets.join(verified_roots.hint("merge"), "node", "left")
    components = components.select(
        "digest", "key", F.coalesce("root", "node").alias("root")
    )
    canonical_keys = components.groupBy("root").agg(F.min("key").alias("first"))
    canonical_keys = shuffle_lookup_join(components, canonical_keys, ["root"])
    joined = shuffle_lookup_join(
        rows, canonical_keys.select("digest", "first"), ["digest"]
    )
    return joined.select("key", "n_shingles", F.coalesce("first", "key").alias("first"))


def _build_prefix_postings(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Build the postings for each shingle set's prefix, excluding singleton posting lists."""
    k = minhash.coordinates
    threshold = minhash.min_collisions
    postings = sets.select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    list_id = (F.col("value").cast("bigint") * k + F.col("coordinate")).alias("group")
    postings = postings.select("node", list_id)
    list_sizes = postings.groupBy("group").count().where(F.col("count") > 1)
    # Rank posting lists by length, then by coordinate, so all documents use the same order.
    rank = (F.col("count") * k + F.pmod("group", k)).alias("rank")
    shared_postings = shuffle_lookup_join(postings, list_sizes, ["group"], "inner")
    shared_postings = shared_postings.select("node", rank).repartition("node")
    ranked = shared_postings.groupBy("node").agg(
        F.sort_array(F.collect_list("rank")).alias("ranks")
    )
    prefixes = ranked.where(F.size("ranks") >= threshold).select(
        "node", F.slice("ranks", 1, F.size("ranks") - threshold + 1).alias("ranks")
    )
    signatures = sets.select("node", "signature", "sketch")
    prefix_postings = write_through(prefixes.join(signatures.hint("merge"), "node"))
    prefix_postings = prefix_postings.withColumn("rank", F.explode("ranks"))
    prefix_postings = prefix_postings.withColumn(
        "coordinate", (F.col("rank") % k).cast("int")
    )
    return prefix_postings.withColumn("value", F.get("signature", "coordinate")).select(
        list_id,
        F.floor(F.col("rank") / k).alias("load"),
        "node",
        F.lit(1).alias("weight"),
        F.col("sketch").alias("payload"),
    )


def _get_neighbourhood_members(
    candidate_roots: DataFrame, sets: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Return the members of each candidate group with their texts."""
    candidate_keys = broadcast_keys_if_small(
        candidate_roots.join(sets.select("node", "key").hint("merge"), "node")
    )
    members = texts.join(candidate_keys, "key").dropDuplicates(["node"])
    members = write_through(
        members.select(
            F.col("root").alias("group"),
            "node",
            F.least(
                F.ceil(F.octet_length("text") / _PLACE_BYTES), F.lit(block_size)
            ).alias("weight"),
            F.col("text").alias("payload"),
        )
    )
    # The exact load matters only for the few candidate groups that span more than one block.
    loads = members.groupBy("group").agg(F.sum("weight").alias("load"))
    large_groups = broadcast_if_small(loads.where(F.col("load") > block_size))
    return lookup_join(members, large_groups, ["group"]).fillna({"load": block_size})


def _matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
