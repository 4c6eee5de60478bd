"""Reports over a corpus folder containing `documents`, `labels` and `benchmark` Parquet tables.

Each report applies one operator to all documents. Models are trained on a subset of folds and
score every document; `held_out` flags the rows that can be used for evaluation.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.llm.corpus import in_fold, read_documents, read_table
from cutbook.llm.decontamination import PositionalIndex, measure_contamination
from cutbook.llm.language import fit_language_model, identify_language
from cutbook.llm.line_dedup import dedup_lines
from cutbook.llm.near_duplicates import MinHash, find_near_duplicates
from cutbook.llm.packing import Packer, explode_pieces, pack_sequences
from cutbook.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from cutbook.llm.quality import fit_quality, score_quality
from cutbook.llm.secret_scan import CORE_RULES, BlobLedger, scan_secrets
from cutbook.llm.spans import format_spans, filter_spans_by_kind
from cutbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cutbook.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. Holds out a third of the labels."""
    is_holdout = in_fold(3, 1)
    train_labels_df = read_table(spark, folder, "labels").where(~is_holdout)
    docs = read_documents(spark, folder)
    scored_df = score_quality(docs, fit_quality(docs, train_labels_df))
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic. Holds out a fifth of the labels."""
    scored_df = score_toxicity(
        read_documents(spark, folder), fit_toxicity_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag predictions rejected for poor fit.

    A third of the documents are held out.
    """
    is_holdout = in_fold(3, 1)
    docs = read_documents(spark, folder)
    return identify_language(docs, fit_language_model(docs.where(~is_holdout))).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "bits_per_char",
        "rejected",
    )


def secret_findings(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Report the secret spans in each document. Pass a `ledger` folder to reuse earlier scans."""
    blob_ledger = BlobLedger(spark, ledger or new_scratch_path(spark, "ledger"))
    findings_df = scan_secrets(
        read_documents(spark, folder).select("doc_id", "text"), blob_ledger
    )
    return _build_span_report(findings_df, [rule.kind for rule in CORE_RULES])


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document, with their scores."""
    findings_df = find_personal_data(read_documents(spark, folder))
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    scores = F.array_join(F.col("spans.score").cast("array<string>"), ",")
    return _build_span_report(findings_df, core_kinds, scores.alias("scores"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the runs of lines that occurred earlier in the corpus."""
    return dedup_lines(read_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    return find_near_duplicates(read_documents(spark, folder), MinHash(shingle_words=2))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report the position of each document piece in packed 2,048-token training sequences."""
    pieces_df = explode_pieces(
        pack_sequences(
            read_table(spark, folder, "documents"), build_packer(tokenizer_path)
        )
    )
    return pieces_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    index = PositionalIndex.build(read_documents(spark, folder))
    items_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return measure_contamination(index, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(items_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def fit_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, excluding the holdout set."""
    train_labels_df = read_table(spark, folder, "labels").where(~_is_toxicity_holdout())
    return fit_toxicity(read_table(spark, folder, "documents"), train_labels_df)


def build_packer(tokenizer_path: str | None = None) -> Packer:
    """Build a `Packer` from the given tokenizer file, or the default one in `TOKENIZER_DIR`."""
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return Packer(path.read_text(encoding="utf-8"))


def _is_toxicity_holdout() -> Column:
    return in_fold(5, 0)


def _build_span_report(
    findings_df: DataFrame, core_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    """Report spans. Counts and digest cover only core kinds, to stay comparable as rules are added."""
    spans = F.col("spans")
    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind]))
            .cast("bigint")
            .alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, core_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
        *extra_cols,
    )
