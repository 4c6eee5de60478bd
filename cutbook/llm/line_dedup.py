"""Deduplicate runs of lines using winnowing (Schleimer et al., 2003).

A run qualifies if it has at least `min_lines` lines or `min_chars` characters. A line is removed if
and only if it lies in a qualifying run that also starts at an earlier position, in the same or an
earlier document. Lines are trimmed before comparison. Blank lines are ignored when matching, and
are kept or removed with the preceding line. The defaults catch every run of whole lines that has
over 50 words.

1. Every qualifying run of up to `min_lines` lines is a window, and selects its minimum line hash as
   a fingerprint. Equal windows select the same line, so duplicates always share a fingerprint.
2. Each occurrence of a fingerprint is joined with only its first occurrence, never with all others.
3. The match is extended in both directions. If it covers a window, its lines are duplicates.
4. A common line may first occur in a different context. The windows that step 3 left uncovered are
   therefore joined with their own first occurrence, and extended in the same way.

Only built-in functions are used. Texts are shuffled at most once, to join with the lines to remove.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.llm.corpus import document_key, text_or_empty, with_key
from cutbook.llm.expressions import covered_positions, let
from cutbook.operators.joins import lookup_join
from cutbook.scratch import write_through

_WHITESPACE = " \t\r\f\v"


@dataclass(frozen=True)
class WinnowingConfig:
    """Minimum length thresholds for a run of lines to be deduplicated."""

    min_lines: int = 3
    min_chars: int = 100

    @property
    def reach(self) -> int:
        """Maximum lines a window extends from its fingerprint. Longer runs are chains of matches."""
        return self.min_lines - 1


def find_repeated_runs(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find runs of lines that duplicate an earlier run.

    In each match, lines `start` to `end` (zero-based, end exclusive) of document `key` duplicate
    lines of document `source_id`. Matches may overlap.
    """
    candidates = write_through(
        _extend_matches(write_through(_select_fingerprints(docs, config)), config)
    )
    uncovered = F.explode(F.filter("windows", lambda window: ~_covers_window(window)))
    before = F.col("window.before")
    after = F.col("window.after")
    window_hash = F.xxhash64(
        F.slice("hashes", config.reach - before + 1, before + after + 1)
    )
    unmatched = candidates.withColumn("window", uncovered)
    unmatched = unmatched.select(
        window_hash.alias("anchor"), "key", "hashes", "numbers"
    )
    matches = candidates.where(F.exists("windows", _covers_window)).drop("windows")
    return matches.unionByName(_extend_matches(unmatched, config)).select(
        "key",
        F.get("numbers", config.reach - F.col("left")).alias("start"),
        F.get("numbers", config.reach + F.col("right") + 1).alias("end"),
        "source_id",
    )


def dedup_lines(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_lines` and `n_removed` for each input row.

    A null or empty text is unchanged and has no lines. A later copy of a qualifying text becomes
    empty. Rows with the same ID and text count as one document, so they are not deduplicated
    against each other.
    """
    n_lines = F.when(
        F.col("row.text") != "", F.size(F.split("row.text", "\n"))
    ).otherwise(0)
    return _with_remaining_text(docs.select("doc_id", "text"), config).select(
        "row.doc_id",
        F.col("remainder").alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("bigint").alias("n_removed"),
    )


def drop_repeated_lines(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Remove duplicate runs from `text`, keeping all columns and updating `n_chars` if present.

    A document is dropped if the removal leaves only whitespace. Unaffected rows are returned as is.
    """
    is_unchanged = F.col("removed").isNull()
    updated_row = F.col("row").withField("text", F.col("remainder"))
    if "n_chars" in docs.columns:
        length = F.length("remainder").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    filtered = _with_remaining_text(docs, config).where(
        is_unchanged | F.col("remainder").rlike(r"\S")
    )
    return filtered.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("r")
    ).select("r.*")


def _with_remaining_text(docs: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Return each `row` with its `removed` line numbers (null if none) and `remainder` text."""
    runs = find_repeated_runs(docs, config).groupBy("key")
    removed = runs.agg(
        covered_positions(F.collect_set(F.struct("start", "end"))).alias("removed")
    )

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed")
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    text = F.col("row.text")
    remainder = F.when(F.col("removed").isNull(), text).otherwise(
        let(F.split(text, "\n"), concat_remaining_lines)
    )
    return lookup_join(with_key(docs), removed, ["key"]).withColumn(
        "remainder", remainder
    )


def _select_fingerprints(docs: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Select fingerprint lines with their windows and the hashes and numbers of nearby lines.

    The line numbers extend one line further to give a match's exclusive end. A null sentinel line
    terminates each text.
    """
    offsets = range(-config.reach, config.reach + 2)

    def build_line_struct(line: Column, line_number: Column) -> Column:
        digest = F.when(line.isNotNull(), F.xxhash64(line))
        return F.struct(
            line_number.alias("number"),
            digest.alias("hash"),
            F.length(line).alias("size"),
        )

    def build_contexts(lines: Column) -> Column:
        return F.transform(
            lines, lambda _, i: F.array(*(F.get(lines, i + k) for k in offsets))
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    lines = F.transform(
        F.array_append(trimmed, F.lit(None).cast("string")), build_line_struct
    )
    lines = F.filter(lines, lambda line: ~line["size"].eqNullSafe(0))
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    rows = texts.select(
        "key", F.explode(let(lines, build_contexts)).alias("around")
    ).select(
        "key",
        F.slice("around.hash", 1, len(offsets) - 1).alias("hashes"),
        F.col("around.number").alias("numbers"),
        F.col("around.size").alias("sizes"),
    )
    window_bounds = [
        (a, b) for a in range(config.min_lines) for b in range(config.min_lines - a)
    ]
    windows = F.array_compact(
        F.array(
            *(
                _winnowing_window(before, after, config)
                for before, after in window_bounds
            )
        )
    )
    anchor = F.get("hashes", config.reach).alias("anchor")
    candidates = rows.select(
        anchor, "key", "hashes", "numbers", windows.alias("windows")
    )
    return candidates.where(F.size("windows") > 0)


def _winnowing_window(before: int, after: int, config: WinnowingConfig) -> Column:
    """Return the window bounds if it qualifies and this line has its rightmost minimum hash."""
    indices = range(config.reach - before, config.reach + after + 1)
    n_chars = sum(F.get("sizes", index) for index in indices)
    is_selected = n_chars >= (
        0 if len(indices) == config.min_lines else config.min_chars
    )
    anchor_hash = F.get("hashes", config.reach)
    for index in indices:
        line_hash = F.get("hashes", index)
        is_selected &= (
            anchor_hash < line_hash
            if index > config.reach
            else anchor_hash <= line_hash
        )
    return F.when(
        is_selected,
        F.struct(F.lit(before).alias("before"), F.lit(after).alias("after")),
    )


def _extend_matches(occurrences: DataFrame, config: WinnowingConfig) -> DataFrame:
    """Measure how far `left` and `right` each later occurrence of an `anchor` matches the first."""
    position = F.struct("key", F.get("numbers", config.reach).alias("line"))
    first_occurrences = occurrences.groupBy("anchor").agg(
        F.min(F.struct(position.alias("place"), "hashes")).alias("source"),
        F.count("*").alias("n"),
    )
    pairs = lookup_join(
        occurrences,
        first_occurrences.where(F.col("n") > 1).drop("n"),
        ["anchor"],
        "inner",
    )

    def count_matching_lines(direction: int) -> Column:
        n_lines = F.lit(config.reach)
        for distance in range(config.reach, 0, -1):
            index = config.reach + direction * distance
            is_match = F.get("hashes", index) == F.get("source.hashes", index)
            n_lines = F.when(is_match, n_lines).otherwise(distance - 1)
        return n_lines

    return pairs.where(position != F.col("source.place")).select(
        *occurrences.columns,
        F.col("source.place.key.doc_id").alias("source_id"),
        count_matching_lines(-1).alias("left"),
        count_matching_lines(1).alias("right"),
    )


def _covers_window(window: Column) -> Column:
    return (window["before"] <= F.col("left")) & (window["after"] <= F.col("right"))
