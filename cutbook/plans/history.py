"""SCD Type 2 history: one row per version of a transaction, valid in [valid_from, valid_to).

Any number of cuts is processed in a single pass, with the same result as merging them one by one.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions.hashing import has_hash_collision_risk, row_hash
from cutbook.functions.instants import has_valid_interval, is_open, is_valid_at
from cutbook.operators.changes import merge_versions, find_version_runs
from cutbook.operators.ordering import with_lag_and_lead
from cutbook.operators.rows import (
    deduplicate,
    duplicate_matching_rows,
    assign_surrogate_keys,
)
from cutbook.plans.cuts import (
    Cut,
    lookup_source_file,
    list_cuts,
    stage_by_transaction,
    stage_for_transaction_window,
    lookup_load_time,
)
from cutbook.plans.staging import stage_load
from cutbook.schemas import (
    BUSINESS_COLUMNS,
    HISTORY_COLUMNS,
    KEY_COLUMNS,
    VERSION_ORDER,
)


def build_history(raw: DataFrame, cuts: Sequence[Cut], last_id: int = 0) -> DataFrame:
    """Build the history from scratch for the given cuts, with version ids above `last_id`."""
    return assign_surrogate_keys(
        _build_versions(raw, cuts).select(*HISTORY_COLUMNS), "version_id", last_id
    )


def merge_cuts(
    open_versions: DataFrame,
    raw: DataFrame,
    cuts: Sequence[Cut],
    last_id: int,
    hot_keys: Sequence[str] = (),
) -> DataFrame:
    """Merge one or more cuts into the open versions, closing outdated ones and adding new ones.

    New versions get ids above `last_id`. `hot_keys` lists skewed transaction ids and only affects
    how the work is distributed.
    """
    incoming = _build_versions(raw, cuts)
    effective_at = F.lit(cuts[0].at)
    regular_rows, remaining_rows = merge_versions(
        open_versions, incoming, "transaction_id", "row_hash", effective_at, hot_keys
    )
    return assign_surrogate_keys(regular_rows, "version_id", last_id).unionByName(
        remaining_rows
    )


def compute_live_positions(raw: DataFrame) -> DataFrame:
    """Return the product, fund, type and amount of the versions still open after all cuts.

    A version keeps the values from the cut that opened it. Equal hashes imply equal values in these
    four columns, so they can be read from the last cut instead, unless the key risks a hash
    collision. Only those transactions are traced through the earlier cuts.
    """
    cuts = list_cuts(raw)
    in_last_cut = F.col("_batch_id").isin([cut.batch_id for cut in cuts[-1:]])
    staged = stage_for_transaction_window(
        raw.where(in_last_cut | has_hash_collision_risk(KEY_COLUMNS)), cuts
    )
    live = find_version_runs(staged, "transaction_id", "row_hash").where(
        F.col("end_cut") > len(cuts)
    )
    return live.select("product", "fund", "type", "amount")


def build_history_by_file_name(raw: DataFrame) -> DataFrame:
    """Build the history as if every file had been loaded once, in file name order.

    Only the latest load of each file is used. Validity is expressed in file names, because load
    times may not follow this order.
    """
    latest_loads = {cut.filename: cut for cut in list_cuts(raw)}
    cuts = [latest_loads[filename] for filename in sorted(latest_loads)]
    return _find_version_boundaries(raw, cuts).select(
        "transaction_id",
        *BUSINESS_COLUMNS,
        "row_hash",
        lookup_source_file(cuts, F.col("cut_no")).alias("from_file"),
        lookup_source_file(cuts, F.col("end_cut")).alias("to_file"),
    )


def roll_back_history(history: DataFrame, as_of: datetime) -> DataFrame:
    """Roll the history back to `as_of`, flagging versions closed since then as `reopened`."""
    closed_later = F.coalesce(F.col("valid_to") > as_of, F.lit(False))
    return history.where(F.col("valid_from") <= as_of).withColumns(
        {"valid_to": F.when(~closed_later, F.col("valid_to")), "reopened": closed_later}
    )


def repair_overlaps(history: DataFrame) -> DataFrame:
    """Remove overlaps by capping each version's `valid_to` at the next version's `valid_from`.

    Versions whose interval is empty or invalid, before or after capping, are dropped.
    """
    versions = with_lag_and_lead(
        history.where(has_valid_interval()),
        ["transaction_id"],
        VERSION_ORDER,
        ["valid_from"],
    )
    capped = versions.withColumn("valid_to", F.least("valid_to", "next.valid_from"))
    return capped.where(has_valid_interval()).select(*history.columns)


def get_state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each transaction's version valid at `as_of`, taking the latest if several overlap."""
    return get_latest_versions(history.where(is_valid_at(as_of)))


def to_validity_deltas(history: DataFrame) -> DataFrame:
    """Emit a +1 delta at the start of each version and, if it is closed, a -1 delta at its end.

    `step` holds the delta and `at` its timestamp. The deltas up to a timestamp sum to the number of
    versions valid then, so one running total answers any number of point-in-time queries. Versions
    that were never valid are excluded.
    """
    is_end = F.col("_exits")
    delta_columns = {
        "at": F.when(is_end, F.col("valid_to")).otherwise(F.col("valid_from")),
        "step": F.when(is_end, -1).otherwise(1),
    }
    versions = duplicate_matching_rows(
        history.where(has_valid_interval()), ~is_open(), "_exits"
    )
    return versions.withColumns(delta_columns).drop("_exits")


def signed_delta(value: Column) -> Column:
    """Apply the sign of a `to_validity_deltas` row to `value`, for use in a running total."""
    return F.when(F.col("step") < 0, -value).otherwise(value)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the version with the latest `valid_from` for each transaction."""
    return deduplicate(
        versions, ["transaction_id"], [F.desc("valid_from"), F.desc("version_id")]
    )


def _find_version_boundaries(raw: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    """Return the staged rows that start a version, with its opening and closing cut numbers."""
    if len(cuts) == 1:
        # Recompute `row_hash` after staging to keep it out of the shuffle.
        run_columns = {"row_hash": row_hash(), "cut_no": F.lit(1), "end_cut": F.lit(2)}
        return stage_load(raw, cuts[0].batch_id).withColumns(run_columns)
    return find_version_runs(
        stage_by_transaction(raw, cuts), "transaction_id", "row_hash"
    )


def _build_versions(raw: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    validity = {
        "valid_from": lookup_load_time(cuts, F.col("cut_no")),
        "valid_to": lookup_load_time(cuts, F.col("end_cut")),
    }
    return _find_version_boundaries(raw, cuts).withColumns(
        {**validity, "version_id": F.lit(None).cast("bigint")}
    )
