"""Queries on transaction corrections, lineage and merchant name variants."""

from pyspark.sql import DataFrame, SparkSession

from cutbook.plans import corrections, merchants
from cutbook.sources import tables


def correction_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the old and new values of every corrected amount, description and merchant.

    A transaction that reappears after a gap is not a correction, even if its values changed.
    """
    return corrections.correction_details(tables.history(spark, folder))


def reverted_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find reverted corrections and how long the incorrect values were visible."""
    return corrections.reverted_corrections(tables.history(spark, folder))


def rekeyed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find corrections to a date, product, fund or type, which appear as a delete and an insert.

    Only unambiguous matches are reported.
    """
    return corrections.rekeyed_transactions(tables.history(spark, folder))


def movement_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Map every transaction id to a stable id for the underlying movement.

    Transaction ids are grouped if `rekeyed_transactions` links them, directly or transitively.
    """
    return corrections.movement_lineage(tables.history(spark, folder))


def late_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize by product how many days movements take to arrive in the history.

    The cumulative share indicates how long to wait before a day's figures are reliable.
    """
    return corrections.summarize_arrival_delays(tables.history(spark, folder))


def version_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize version lifetimes by product and closing event (correction or deletion)."""
    return corrections.version_lifetimes(tables.history(spark, folder))


def merchant_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each merchant name variant to its canonical name, so typos do not split totals.

    Variants are clustered if a chain of single-character edits connects them.
    """
    return merchants.cluster_merchant_names(tables.raw(spark, folder))
