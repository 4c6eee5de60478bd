"""Declarative data quality checks. All checks on a table run in a single pass."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.listings import collect_listing, create_listing_df

PASS, WARN, ERROR = "pass", "warn", "error"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """A data quality rule for one table.

    `suspect` is true for every row that may contribute to a failure, and `failures` is the
    aggregate that counts the failures. `offenders` takes the table and returns the violations.
    """

    name: str
    severity: str
    suspect: Column
    failures: Column
    offenders: Callable[[DataFrame], DataFrame]


class ChecksFailed(Exception):
    """Raised when an error-severity check fails. `report` holds the result of every check."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def forbid(name: str, condition: Column, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row matching the condition."""
    failures = F.count_if(condition)
    return Check(name, severity, condition, failures, lambda df: df.where(condition))


def not_null(column: str, severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row where the column is null."""
    return forbid(f"{column}_not_null", F.col(column).isNull(), severity)


def accepted_values(column: str, values: Sequence[str], severity: str = ERROR) -> Check:
    """Build a check that counts one failure per distinct value not in `values`. Nulls pass."""
    is_invalid = ~F.col(column).isin(*values)
    return Check(
        f"{column}_accepted",
        severity,
        is_invalid,
        F.count_distinct(F.when(is_invalid, F.col(column))),
        lambda df: df.where(is_invalid)
        .groupBy(column)
        .agg(F.count("*").alias("row_count")),
    )


def unique(columns: Sequence[str], severity: str = ERROR) -> Check:
    """Build a check that counts one failure per row after a key's first. Nulls compare equal."""

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*columns).agg(F.count("*").alias("row_count"))
        return counts.where(F.col("row_count") > 1)

    duplicate_count = F.count("*") - F.count_distinct(F.struct(*columns))
    return Check(
        f"{'_'.join(columns)}_unique",
        severity,
        F.lit(True),
        duplicate_count,
        find_duplicate_keys,
    )


def is_suspect(checks: Sequence[Check]) -> Column:
    """Return a predicate for rows that may fail a check. Filtering on it preserves failure counts."""
    return reduce(or_, [check.suspect for check in checks])


def evaluate_checks(
    layers: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per layer and check, with its failure count and status."""
    results = [
        _count_failures(name, layers[name], checks) for name, checks in suite.items()
    ]
    status = F.when(F.col("failures") == 0, PASS).otherwise(F.col("severity"))
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def enforce_checks(report: DataFrame) -> DataFrame:
    """Run all checks in a report, log warnings, and raise ChecksFailed on any error."""
    results = collect_listing(report)
    rows = [tuple(result.values()) for result in results]
    results_df = create_listing_df(report.sparkSession, rows, report.schema.toDDL())
    errors = []
    for result in results:
        summary = "{layer}.{check_name}: {failures} failures".format(**result)
        if result["status"] == WARN:
            log.warning(summary)
        elif result["status"] == ERROR:
            errors.append(summary)
    if errors:
        raise ChecksFailed("; ".join(errors), results_df)
    return results_df


def _count_failures(layer: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            check.failures.alias("failures"),
        )
        for check in checks
    ]
    aggregated_df = df.agg(F.array(*result_structs).alias("outcomes"))
    return aggregated_df.select(F.lit(layer).alias("layer"), F.inline("outcomes"))
