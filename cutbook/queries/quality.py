"""Data quality checks and audits."""

from pyspark.sql import DataFrame, SparkSession

from cutbook.plans import quality
from cutbook.plans.events import label_by_client
from cutbook.plans.marts import build_current_transactions
from cutbook.scratch import new_scratch_path
from cutbook.sources import tables
from cutbook.sources.stored import StoredTable


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard checks on staging, the current state and the history, and return a report.

    All checks are evaluated. Warnings are logged, and any error raises ChecksFailed with the
    report attached.
    """
    return quality.check_layers(
        quality.get_staged_check_candidates(tables.raw(spark, folder)),
        build_current_transactions(tables.read_open_versions(spark, folder)),
        label_by_client(tables.history(spark, folder)),
    )


def zero_amount_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged inflows and outflows with a zero amount, across all loads.

    They may be valid, so they only trigger a warning.
    """
    return quality.find_zero_amount_movements(tables.raw(spark, folder))


def unaccepted_types(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw movement types that staging does not recognise, and when each first appeared.

    Staging sets them to null, so the rows pass downstream checks but are omitted from net flow.
    """
    return quality.find_unaccepted_types(tables.raw(spark, folder))


def rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Build the audit table of raw client ids, dates, amounts and types rejected during cleaning.

    Each entry has the original text, the reason (missing or invalid) and a dropped-row flag.
    """
    audit_table = StoredTable(spark, new_scratch_path(spark, "rejected-values"))
    audit_table.replace(quality.rejected_values(tables.raw(spark, folder)))
    return audit_table.read()


def unreadable_formats(spark: SparkSession, folder: str) -> DataFrame:
    """List the patterns of raw dates and amounts that staging cannot parse, each with an example.

    A frequent pattern, such as 9999/99/99, is a format that cleaning should support. Supported
    formats also appear here when a date is invalid or an amount overflows.
    """
    return quality.unreadable_formats(tables.raw(spark, folder))


def product_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Map product name variants in the current state to their canonical names.

    Staging preserves case and internal whitespace in product names, so reports treat each variant
    as a separate product and omit its movements from the canonical product's totals.
    """
    return quality.product_spellings(tables.read_open_versions(spark, folder))


def duplicate_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate business keys within a load, and the amount dropped by deduplication.

    If the values differ, two distinct movements may have been collapsed under one key.
    """
    return quality.find_duplicate_keys(tables.raw(spark, folder))


def duplicate_current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transactions in the current mart, which are overcounted in every total."""
    return quality.find_duplicate_transactions(tables.read_open_versions(spark, folder))


def hash_ambiguities(spark: SparkSession, folder: str) -> DataFrame:
    """Find hash collisions caused by the lack of escaping in the hash input.

    A transaction id collision merges two movements, and a row hash collision hides a correction.
    """
    return quality.find_hash_ambiguities(tables.raw(spark, folder))


def snapshot_hash_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored versions that were modified after they were hashed.

    Merges compare only hashes, so they would never detect or repair these changes.
    """
    return quality.find_hash_mismatches(tables.history(spark, folder))


def history_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find overlapping versions, duplicate open versions and versions that were never valid.

    Any of these makes counts and totals incorrect for some point in time.
    """
    return quality.history_violations(tables.history(spark, folder))
