"""Connect matching group members without materializing all pairs or a large group in one task.

Members are compared within tiles of bounded size, and each tile emits only enough edges to connect
its matches. A small group is a single tile. A large one takes two passes:

1. It is hash-partitioned into blocks, and a few pivot members are replicated to every block. This
   pass connects a group of near-duplicates of any size at linear cost.
2. Members outside the group's main component are compared with all others, block by block. This
   covers every pair that could still merge two components.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.llm.arrays import concat_ranges, iter_slice_bounds, to_utf8_bytes
from cutbook.llm.batches import rebatch_by_group
from cutbook.operators.components import find_component_roots
from cutbook.operators.joins import broadcast_if_small, lookup_join, shuffle_lookup_join
from cutbook.scratch import write_through

# Takes member payloads and returns a predicate that tests pairs of payload indices for a match.
Matcher = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# This many edges use a few tens of megabytes in a single task.
MAX_TASK_LINKS = 1 << 20

_PIVOTS = 8
_PAYLOAD_BYTES = 1 << 20


def connect_within_groups(
    members: DataFrame, matcher: Matcher, block: int
) -> DataFrame:
    """Map every `node` that has a match in any of its groups to the `root` of its component.

    `members` has one row per `group` and `node`, both longs. `payload` is the text or bytes passed
    to the matcher, and `weight` is how much of the block capacity `block` the member uses. `load`
    is an upper bound on the group's total weight. The table is read twice.
    """
    roots = connected_components(
        _find_matching_edges(_build_pivot_tiles(members, block), matcher)
    )
    large_groups = shuffle_lookup_join(
        members.where(F.col("load") > block), roots, ["node"]
    )
    # Relabel each member with its component root, but still assign blocks by its original node ID.
    relabel_columns = {"draw": F.xxhash64("node"), "node": F.coalesce("root", "node")}
    large_groups = write_through(large_groups.withColumns(relabel_columns).drop("root"))
    multi_component_groups = broadcast_if_small(
        _find_multi_component_groups(large_groups, block)
    )
    if multi_component_groups.isEmpty():
        return roots
    tiles = _build_remaining_tiles(
        lookup_join(large_groups, multi_component_groups, ["group"], "inner")
    )
    return connected_components(_find_matching_edges(tiles, matcher).unionByName(roots))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map both endpoints of each (`node`, `root`) edge to the minimum node in their component.

    Up to `MAX_TASK_LINKS` edges are resolved in a single task. Larger graphs use iterative joins.
    """
    edges = write_through(edges)
    if edges.count() <= MAX_TASK_LINKS:
        return write_through(edges.coalesce(1).mapInArrow(_resolve, edges.schema))
    roots = find_component_roots(edges, "node", "root")
    self_loops = roots.select(F.col("root").alias("node"), "root").distinct()
    return write_through(roots.unionByName(self_loops))


def _build_pivot_tiles(members: DataFrame, block: int) -> DataFrame:
    n_blocks = F.ceil(F.col("load") / block)
    is_pivot = F.pmod(F.xxhash64("node", "group"), F.col("load")) < _PIVOTS
    block_id = F.pmod(F.xxhash64("group", "node"), n_blocks)
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(block_id)
    )
    assigned = members.select(
        "group", "node", "payload", F.explode(block_ids).alias("block")
    )
    tile_id = F.xxhash64("group", "block").alias("tile")
    return assigned.select(tile_id, F.lit(True).alias("probes"), "node", "payload")


def _find_multi_component_groups(members: DataFrame, block: int) -> DataFrame:
    """Find groups with multiple components, with their main (heaviest) one and block counts."""
    components = members.groupBy("group", "node").agg(F.sum("weight").alias("weight"))
    groups = components.groupBy("group").agg(
        F.max_by("node", "weight").alias("main"),
        F.ceil(F.max("weight") / block).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block).alias("loose_blocks"),
    )
    return groups.where(F.col("loose_blocks") > 0)


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside the main component with itself and all later blocks.

    The main component's blocks are numbered last.
    """
    n_other_blocks = F.col("loose_blocks")
    n_main_blocks = F.col("main_blocks")
    node_hash = F.col("draw")
    is_main = F.col("node") == F.col("main")
    block_id = F.when(
        is_main, n_other_blocks + F.pmod(node_hash, n_main_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    assigned = members.withColumn("own", block_id).withColumn(
        "met", F.explode(paired_block_ids)
    )
    tile_id = F.xxhash64("group", F.least("own", "met"), F.greatest("own", "met"))
    is_probe = F.col("own") <= F.col("met")
    return assigned.select(
        tile_id.alias("tile"), is_probe.alias("probes"), "node", "payload"
    )


def _find_matching_edges(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return enough edges to connect each probe member with all its matches in the same tile."""

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets in rebatch_by_group(batches, "tile"):
            for start, end in iter_slice_bounds(
                to_utf8_bytes(rows["payload"]).offsets[offsets], _PAYLOAD_BYTES
            ):
                bounds = offsets[start : end + 1]
                yield _link_tiles(
                    rows[bounds[0] : bounds[-1]], bounds - bounds[0], matcher
                )

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", F.desc("probes")
    )
    return sorted_tiles.mapInArrow(link_batches, "node bigint, root bigint")


def _link_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, matcher: Matcher
) -> pa.RecordBatch:
    """Compare each probe with later rows not yet connected to it, vectorized across tiles."""
    nodes, node_indices = np.unique(rows["node"].to_numpy(), return_inverse=True)
    is_probe = rows["probes"].to_numpy(zero_copy_only=False)
    roots = np.arange(len(nodes))
    predicate = matcher(rows["payload"])
    cursors, ends = offsets[:-1], offsets[1:]
    while (is_active := is_probe[cursors] & (cursors + 1 < ends)).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        left = np.repeat(cursors, ends - cursors - 1)
        right = concat_ranges(cursors + 1, ends - cursors - 1)
        is_disjoint = roots[node_indices[left]] != roots[node_indices[right]]
        left = left[is_disjoint]
        right = right[is_disjoint]
        is_match = predicate(left, right)
        roots = _union_components(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
        cursors = cursors + 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.array([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = _union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _union_components(
    roots: np.ndarray, indices: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Union `indices` with `other` pairwise and return each node's minimum connected index."""
    while (is_disjoint := roots[indices] != roots[other]).any():
        indices = roots[indices[is_disjoint]]
        other = roots[other[is_disjoint]]
        np.minimum.at(roots, np.maximum(indices, other), np.minimum(indices, other))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
