"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes converges in about log n iterations. Neighbours are reduced to
their minimum by an aggregate, so a high-degree node's edges are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.operators.joins import shuffle_lookup_join
from cutbook.scratch import iterate_until_converged


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `root`, the smallest node of its component. Roots have no row."""
    links = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    return iterate_until_converged(
        links.distinct(), lambda links: _small_star(_large_star(links)), _has_converged
    )


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _lowest_neighbours(links).withColumnRenamed("node", "root")
    joined_df = shuffle_lookup_join(links, min_neighbours, ["root"])
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = shuffle_lookup_join(links, _lowest_neighbours(links), ["node"], "inner")
    return joined_df.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return True if every node that has a root appears in exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return node_stats.where((F.col("has_root") == 1) & (F.col("n") > 1)).isEmpty()
