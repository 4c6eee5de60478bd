"""Feed health queries: file profiles, load status and diffs between cuts.

Queries on cut files read from `landing` if provided, and otherwise from the export itself.
"""

from pyspark.sql import DataFrame, SparkSession

from cutbook.plans import comparisons, profiling
from cutbook.schemas import STAGED_COLUMNS
from cutbook.sources import tables


def profile_cut_files(
    spark: SparkSession, folder: str, landing: str | None = None
) -> DataFrame:
    """Profile each landing file's rows, clients and columns, and flag pending files.

    The data is profiled before cleaning. An extra row named `all` aggregates across files.
    """
    files = tables.landing(spark, folder, landing).files()
    return profiling.profile_files(files, tables.ledger(spark, folder))


def schema_drift_report(
    spark: SparkSession, folder: str, landing: str | None = None
) -> DataFrame:
    """Report missing columns, extra columns and type changes in each landing file.

    Loading silently accepts all three, although a missing column changes every transaction.
    """
    return profiling.detect_schema_drift(
        spark, tables.landing(spark, folder, landing).files()
    )


def resent_file_changes(
    spark: SparkSession, folder: str, landing: str | None = None
) -> DataFrame:
    """Diff each landing file against the transactions already loaded under its file name.

    Each file name is loaded only once, so the warehouse has skipped these changes.
    """
    files = tables.landing(spark, folder, landing).read_each()
    ledger = tables.ledger(spark, folder)
    raw = tables.raw(spark, folder)
    return comparisons.diff_resent_files(files, ledger, raw)


def cut_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column per load: null, blank and distinct counts, and maximum length.

    A sudden shift between loads suggests a change in the upstream system.
    """
    return profiling.profile_columns(tables.raw(spark, folder))


def files_processed(spark: SparkSession, folder: str) -> DataFrame:
    """List the loaded files with their raw row counts. Archived loads have a count of 0."""
    return profiling.summarize_processed_files(
        tables.ledger(spark, folder), tables.raw(spark, folder)
    )


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the ledger with raw, reporting whether each load appears in both.

    Rows without a ledger entry come from an incomplete load. An entry without rows indicates
    an empty or archived file.
    """
    raw = tables.raw(spark, folder, with_unfinished=True)
    return profiling.reconcile_ledger(tables.ledger(spark, folder), raw)


def latest_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows of the latest usable load, which the next merge would apply."""
    return comparisons.latest_cut(tables.raw(spark, folder)).select(*STAGED_COLUMNS)


def merge_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview merging the latest cut into the stored history, without modifying any table.

    Each transaction is labelled new, corrected, deleted or unchanged, with counts of versions
    closed and added. If a corrupt history has conflicting open versions and the cut matches one,
    the transaction is labelled tidied. `stored_amount` comes from the latest open version.
    """
    return comparisons.preview_merge(
        tables.read_open_versions(spark, folder), tables.raw(spark, folder)
    )


def diff_latest_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the transactions in the two latest cuts.

    Each is labelled new, corrected, deleted or unchanged, with its amount and hash from both cuts.
    """
    return comparisons.diff_latest_cuts(tables.raw(spark, folder))


def cut_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each cut's net amount with that of the previous cut.

    Opening net + added + adjusted - removed = closing net, so every change is accounted for.
    """
    return comparisons.compute_rollforward(tables.raw(spark, folder))


def returning_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find each case of a transaction disappearing from the feed and later reappearing.

    Many reappearances at once suggest an incomplete intervening cut rather than real deletions.
    """
    return comparisons.find_reappearing_transactions(tables.raw(spark, folder))


def identical_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Find cuts that duplicate an earlier cut, which can indicate a stale source.

    Cuts are compared by staged content, ignoring file names, raw formatting and row order.
    """
    return comparisons.find_identical_cuts(tables.raw(spark, folder))


def cut_deletion_guard(
    spark: SparkSession, folder: str, max_missing_percent: float = 10
) -> DataFrame:
    """Flag cuts that look truncated and should not be merged.

    A merge treats every missing row as a deletion. Each cut is compared with the last accepted
    cut, so a bad file never becomes the baseline for the next one.
    """
    return comparisons.evaluate_deletion_guard(
        tables.raw(spark, folder), max_missing_percent
    )
