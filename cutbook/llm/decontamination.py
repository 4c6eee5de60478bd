"""Detect benchmark contamination in training documents with a positional inverted index.

The index holds a posting for every word in the corpus and can be reused across benchmarks. Each
window of a benchmark item is run as a phrase query: its rarest term generates candidate positions,
the second rarest filters them, and the posting lists of common terms are intersected only within
the few remaining documents. Only built-in Spark functions are used.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. It is
stored as a 64-bit hash, called its term. Positions are zero-based word offsets.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cutbook.llm.corpus import (
    broadcast_keys_if_small,
    build_document_key,
    text_or_empty,
    with_key,
)
from cutbook.llm.expressions import covered_positions
from cutbook.operators.joins import broadcast_if_small, lookup_join
from cutbook.scratch import new_scratch_path, temporary_path, write_through
from cutbook.sources.files import Location

WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_CANDIDATE_COLUMNS = ["key", "phrase", "start", "length"]


class PositionalIndex:
    """Postings stored as Parquet. Each file covers a subset of documents and is sorted by term."""

    def __init__(self, spark: SparkSession, path: str):
        index_df = spark.read.parquet(Location(spark, path).literal)
        self._entries = index_df.withColumn(
            "key", build_document_key(F.col("doc_id"), F.col("text_hash"))
        )

    @classmethod
    def build(cls, docs_df: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every row without a shuffle, writing to a new `path` (scratch space by default)."""
        spark = docs_df.sparkSession
        path = path or new_scratch_path(spark, "index")
        texts_df = docs_df.select("doc_id", text_or_empty().alias("text"))
        texts_df = texts_df.withColumn("text_hash", F.xxhash64("text"))
        # A sentinel entry with a null term marks the end of each document and records its length.
        words = F.posexplode(
            F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}|\z"), 0)
        )
        entries_df = texts_df.select(
            "doc_id", "text_hash", words.alias("position", "word")
        )
        term = F.when(F.col("word") != "", term_of(F.col("word"))).alias("term")
        entries_df = entries_df.select(term, "doc_id", "text_hash", "position")
        entries_df.sortWithinPartitions("term").write.parquet(path)
        return cls(spark, path)

    def postings(self, terms_df: DataFrame) -> DataFrame:
        """Return `term`, `key`, `text_hash` and `position` for each occurrence of the terms."""
        query_terms_df = broadcast_if_small(terms_df.select("term").distinct())
        return self._entries.drop("doc_id").join(query_terms_df, "term", "left_semi")

    def documents(self) -> DataFrame:
        """Return the `key` and `n_words` of every indexed row."""
        sentinels_df = self._entries.where(F.col("term").isNull())
        return sentinels_df.select(
            "key", F.col("position").cast("bigint").alias("n_words")
        )


def term_of(word: Column) -> Column:
    """Hash a word to its term. Only words mixing A-Z and non-ASCII need the slow `translate`."""
    lowercased = (
        F.when(F.octet_length(word) == F.length(word), F.lower(word))
        .when(word.rlike("[A-Z]"), F.translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )
    return F.xxhash64(lowercased)


def find_phrases(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return `key`, `item_id`, `start`, `length` and `distance` for each benchmark window match.

    A window is `window` consecutive words of an item, or the whole item if shorter. It matches
    when every word is within `slop` of its expected position relative to the rarest word.
    `distance` is the largest such deviation: 0 is an exact phrase match, and anything higher is a
    proximity match, which tolerates inserted and swapped words. Items without words are skipped.
    """
    windows_df = write_through(_build_benchmark_windows(benchmark_df, window))
    terms_df = write_through(_rank_terms_by_rarity(windows_df, index))
    rarest_df = terms_df.where(F.col("rank") == 1)
    second_rarest_df = terms_df.where(F.col("rank") == F.least(F.lit(2), "length"))

    anchors_df = index.postings(rarest_df).join(broadcast_if_small(rarest_df), "term")
    anchors_df = anchors_df.withColumn("start", F.col("position") - F.col("offset"))
    candidates_df = _intersect_postings(
        anchors_df,
        second_rarest_df,
        index.postings(second_rarest_df),
        slop,
        "left_semi",
    )
    candidates_df = write_through(candidates_df.select(_CANDIDATE_COLUMNS).distinct())

    candidate_hashes_df = broadcast_if_small(
        candidates_df.select("key.text_hash").distinct()
    )
    postings_df = index.postings(terms_df).join(
        candidate_hashes_df, "text_hash", "left_semi"
    )
    gaps_df = _intersect_postings(
        candidates_df, terms_df, postings_df, slop, "inner"
    ).groupBy(*_CANDIDATE_COLUMNS, "offset")
    gaps_df = gaps_df.agg(
        F.min(F.abs(F.col("position") - F.col("expected"))).alias("gap")
    )
    matches_df = gaps_df.groupBy(_CANDIDATE_COLUMNS).agg(
        F.max("gap").alias("distance"), F.count("*").alias("n")
    )
    items_df = broadcast_if_small(windows_df.select("phrase", "item_id").distinct())
    matches_df = matches_df.where(F.col("n") == F.col("length")).join(
        items_df, "phrase"
    )
    return matches_df.select("key", "item_id", "start", "length", "distance")


def measure_contamination(
    index: PositionalIndex, benchmark_df: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items` and `near_items` for each indexed row.

    `n_hit` counts the words covered by exact matches, and `items` lists their sorted item IDs.
    `near_items` lists items with only proximity matches. Null text has no words. Items with a null
    ID count towards `n_hit` but are not listed. Duplicate items and rows do not affect the metrics.
    """
    is_exact = F.col("distance") == 0
    exact_items = F.collect_set(F.when(is_exact, F.col("item_id")))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    matches_df = find_phrases(index, benchmark_df, window, slop).groupBy("key")
    matches_df = matches_df.agg(
        F.size(covered_positions(F.collect_set(F.when(is_exact, span)))).alias("n_hit"),
        F.sort_array(exact_items).alias("items"),
        F.sort_array(F.array_except(F.collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    return lookup_join(index.documents(), matches_df, ["key"]).select(
        "key.doc_id",
        "n_words",
        F.zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("items", "near_items")),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows containing an exact benchmark window. Keep the rest as is, including duplicates."""
    with temporary_path(docs_df.sparkSession, "index") as path:
        matches_df = find_phrases(
            PositionalIndex.build(docs_df, path), benchmark_df, window, slop=0
        )
        contaminated_keys_df = broadcast_keys_if_small(
            matches_df.select("key").distinct()
        )
    return (
        with_key(docs_df).join(contaminated_keys_df, "key", "left_anti").select("row.*")
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Split items into sliding `terms` windows. Duplicates share a `phrase` and are queried once."""
    terms = F.transform(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), term_of
    )
    items_df = benchmark_df.select("item_id", terms.alias("terms"))
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1))
    )
    windows_df = items_df.where(F.size("terms") > 0).withColumn(
        "first", F.explode(window_starts)
    )
    windows_df = windows_df.select(
        "item_id", F.slice("terms", "first", window).alias("terms")
    )
    return windows_df.withColumn("phrase", F.xxhash64("terms"))


def _rank_terms_by_rarity(windows_df: DataFrame, index: PositionalIndex) -> DataFrame:
    """Return each phrase's terms with their `offset` and corpus frequency `rank` (1 is rarest)."""
    phrases_df = windows_df.dropDuplicates(["phrase"]).withColumn(
        "length", F.size("terms")
    )
    terms_df = phrases_df.select(
        "phrase", "length", F.posexplode("terms").alias("offset", "term")
    )
    term_counts_df = lookup_join(
        terms_df, index.postings(terms_df).groupBy("term").count(), ["term"]
    )
    rarity_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return term_counts_df.withColumn("rank", F.row_number().over(rarity_window)).drop(
        "count"
    )


def _intersect_postings(
    candidates_df: DataFrame,
    terms_df: DataFrame,
    postings_df: DataFrame,
    slop: int,
    how: str,
) -> DataFrame:
    """Join each candidate's terms to the postings within `slop` of their expected positions.

    The join key includes a position block to avoid quadratic work on heavily repeated words.
    """
    block_size = 8 * slop + 1
    query_terms_df = broadcast_if_small(terms_df.select("phrase", "offset", "term"))
    expected_df = candidates_df.select(_CANDIDATE_COLUMNS).join(
        query_terms_df, "phrase"
    )
    expected_df = expected_df.withColumn("expected", F.col("start") + F.col("offset"))
    min_block, max_block = (
        F.floor((F.col("expected") + shift) / block_size) for shift in (-slop, slop)
    )
    expected_df = expected_df.withColumn(
        "block", F.explode(F.sequence(min_block, max_block))
    )
    actual_df = postings_df.select(
        F.col("term").alias("held"), F.col("key").alias("holder"), "position"
    )
    join_conditions = [
        F.col("term") == F.col("held"),
        F.col("key") == F.col("holder"),
        F.col("block") == F.floor(F.col("position") / block_size),
        F.abs(F.col("position") - F.col("expected")) <= slop,
    ]
    return expected_df.join(actual_df, join_conditions, how)
