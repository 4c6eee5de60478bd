"""Resolve spelling variants of merchant names to a canonical name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.functions.cleaning import normalize_name
from cutbook.operators.components import find_component_roots
from cutbook.operators.joins import lookup_join
from cutbook.operators.spelling import find_single_edit_edges
from cutbook.scratch import materialize


def cluster_merchant_names(raw: DataFrame) -> DataFrame:
    """Map each spelling to the most frequent one in its connected component of single edits."""
    # Materialize so the nondeterministic ids stay stable across evaluations.
    names_df = materialize(
        raw.groupBy(normalize_name(F.col("commercial_name")).alias("commercial_name"))
        .agg(F.count("*").alias("row_count"))
        .dropna()
        .withColumn("node", F.monotonically_increasing_id())
    )
    roots_df = find_component_roots(
        find_single_edit_edges(names_df, "node", "commercial_name"), "node", "linked_id"
    )
    members_df = names_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    frequency_order = F.struct(-F.col("row_count"), "commercial_name")
    clusters_df = members_df.groupBy("root").agg(
        F.min_by("commercial_name", frequency_order).alias("canonical_name"),
        F.count("*").alias("group_size"),
    )
    return lookup_join(members_df, clusters_df, ["root"]).select(
        "commercial_name", "row_count", "canonical_name", "group_size"
    )
