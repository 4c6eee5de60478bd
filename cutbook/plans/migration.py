"""Migrate a history to new cleaning rules for the transaction key columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions import cleaning
from cutbook.functions.hashing import transaction_id
from cutbook.functions.instants import has_valid_interval, is_open
from cutbook.operators.joins import broadcast_if_small
from cutbook.operators.ordering import with_lag_and_lead
from cutbook.operators.periods import resolve_effective_periods
from cutbook.schemas import VALIDITY_COLUMNS, VERSION_ORDER

# Text cleaning functions, keyed by their user-facing name.
TEXT_RULES = {
    "trimmed": cleaning.blank_to_null,
    "name": cleaning.normalize_name,
    "label": cleaning.normalize_label,
}

# New cleaning rules by column.
Rules = Mapping[str, Callable[[Column], Column]]


def rekey_history(history_df: DataFrame, rules: Rules) -> DataFrame:
    """Rekey the history under `rules`, recording `old_version_id` and `old_transaction_id`.

    Transactions that now share an id are merged. Where their versions overlap, the one that
    started last takes precedence, so a version may be truncated, split or dropped. Versions with
    an empty validity interval are also dropped. Overlap resolution runs only on the affected
    transactions, and uses only their ids and timestamps.
    """
    versions_df = (
        history_df.where(has_valid_interval())
        .withColumnRenamed("transaction_id", "old_transaction_id")
        .withColumns({name: rule(F.col(name)) for name, rule in rules.items()})
        .withColumn("transaction_id", transaction_id())
    )
    intervals_df = versions_df.select("transaction_id", "version_id", *VALIDITY_COLUMNS)
    next_valid_from = F.col("next.valid_from")
    overlaps_next = next_valid_from.isNotNull() & (
        is_open() | (F.col("valid_to") > next_valid_from)
    )
    adjacent_df = with_lag_and_lead(
        intervals_df, ["transaction_id"], VERSION_ORDER, ["valid_from"]
    )
    conflict_ids_df = broadcast_if_small(
        adjacent_df.where(overlaps_next).select("transaction_id").distinct()
    )

    conflicts_df = versions_df.join(conflict_ids_df, "transaction_id", "left_semi")
    periods_df = conflicts_df.select(
        "transaction_id", F.struct(*VERSION_ORDER), *VALIDITY_COLUMNS
    )
    effective_df = resolve_effective_periods(
        periods_df.toDF("group", "rank", "start", "end")
    )
    effective_df = effective_df.select("rank.version_id", "start", "end")
    resolved_df = conflicts_df.drop(*VALIDITY_COLUMNS).join(
        effective_df.toDF("version_id", *VALIDITY_COLUMNS), "version_id"
    )
    return (
        versions_df.join(conflict_ids_df, "transaction_id", "left_anti")
        .unionByName(resolved_df)
        .withColumnRenamed("version_id", "old_version_id")
        .select(
            "old_version_id",
            "old_transaction_id",
            *history_df.drop("version_id").columns
        )
    )
