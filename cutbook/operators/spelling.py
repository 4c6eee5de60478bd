"""Match strings at edit distance 1 without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.operators.joins import lookup_join

# Block size in characters. Most names fit in one block.
BLOCK = 128


def find_single_edit_edges(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """Return edges (`id_col`, `linked_id`) whose connected components are chains of single edits.

    A pattern is a string with one wildcard that matches zero or one character. Each distinct string
    yields one pattern per character and one per insertion point. Two strings share a pattern if and
    only if they differ by one insertion, deletion or substitution, so linking each string to one
    representative per pattern gives the same components as linking all pairs.
    """
    patterns = _hash_wildcard_patterns(df, id_col, text)
    shared_patterns = (
        patterns.groupBy("_pattern")
        .agg(F.min(id_col).alias("linked_id"), F.count("*").alias("_members"))
        .where(F.col("_members") > 1)
    )
    return lookup_join(patterns, shared_patterns, ["_pattern"], "inner").select(
        id_col, "linked_id"
    )


def _hash_wildcard_patterns(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """Hash every wildcard pattern of each string.

    The text outside the wildcard's block is hashed once per block, so a long string is not
    rescanned for every character.
    """
    full_text = F.col(text)
    block = F.col("_block")
    width = F.col("_width")
    start = F.col("_start")
    wildcard_pos = F.col("_gap")
    block_starts = F.sequence(F.lit(0), F.length(full_text) - width, F.lit(BLOCK))
    blocks = (
        df.withColumn("_width", F.explode(F.lit([0, 1])))
        .where(F.length(full_text) >= width)
        .withColumn("_start", F.explode(block_starts))
        .select(
            id_col,
            width,
            F.substring(full_text, start + 1, BLOCK + width).alias("_block"),
            F.md5(_remove_substring(full_text, start, BLOCK + width)).alias("_outside"),
        )
    )
    last_pos = F.least(F.length(block) - width, F.lit(BLOCK - 1))
    pattern_hash = F.unhex(
        F.md5(F.concat("_outside", _remove_substring(block, wildcard_pos, width)))
    )
    wildcards = blocks.withColumn("_gap", F.explode(F.sequence(F.lit(0), last_pos)))
    return wildcards.select(id_col, pattern_hash.alias("_pattern"))


def _remove_substring(text: Column, start: Column, length: Column) -> Column:
    """Remove a substring and prefix the result with its 0-based `start` offset."""
    before = F.substring(text, 1, start)
    after = F.substr(text, start + length + 1)
    return F.concat(start.cast("string"), F.lit(":"), before, after)
