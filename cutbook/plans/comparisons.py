"""Diff cuts and history snapshots to explain changes and catch bad files before they are merged."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutbook.functions.hashing import hash_to_binary, hash_to_hex
from cutbook.functions.money import signed_amount, total
from cutbook.listings import collect_listing, create_listing_df
from cutbook.operators.changes import (
    diff_snapshots,
    diff_consecutive_snapshots,
    flatten_diff_columns,
)
from cutbook.operators.joins import lookup_join
from cutbook.plans.conforming import union_cuts
from cutbook.plans.cuts import (
    Cut,
    lookup_batch_id,
    lookup_source_file,
    list_raw_loads,
    list_latest_cuts,
    list_cuts,
    list_ledger_loads,
    with_cut_number,
    stage_cuts,
    stage_for_transaction_window,
    list_usable_loads,
)
from cutbook.plans.history import get_state_as_of
from cutbook.plans.staging import identify, keep_last, stage_load
from cutbook.schemas import CORRECTED, DELETED, NEW, UNCHANGED, VERSION_ORDER
from cutbook.scratch import materialize

# Outcome for a transaction with conflicting open versions, one of which matches the cut.
TIDIED = "tidied"

_GUARD_SCHEMA = (
    "_batch_id string, staged_rows bigint, baseline_batch_id string, missing_rows bigint, "
    "accepted boolean"
)


def latest_cut(raw: DataFrame) -> DataFrame:
    """Return the staged rows of the latest load that has any."""
    cuts = list_latest_cuts(raw, list_raw_loads(raw), 1)
    return stage_load(raw, cuts[-1].batch_id if cuts else None)


def diff_latest_cuts(raw: DataFrame) -> DataFrame:
    """Diff every transaction between the two latest cuts, staging only those two."""
    cuts = list_latest_cuts(raw, list_raw_loads(raw), 2)
    *_, old_batch_id, new_batch_id = [None, None, *(cut.batch_id for cut in cuts)]
    return _compare_transactions(
        stage_load(raw, old_batch_id),
        stage_load(raw, new_batch_id),
        ["amount", "row_hash"],
    )


def preview_merge(open_versions: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the versions that merging the latest cut would close and insert, per transaction.

    A merge closes every open version whose hash is not in the cut, and inserts the cut's version
    unless it is already open. The result is empty if there are no cuts.
    """
    cuts = list_latest_cuts(raw, list_raw_loads(raw), 1)
    source = stage_load(raw, cuts[0].batch_id if cuts else None).select(
        "transaction_id", F.struct("id_cliente", "amount", "row_hash").alias("cut")
    )
    source = materialize(source)
    hash_matches = F.col("row_hash").eqNullSafe(F.col("cut.row_hash"))
    target = lookup_join(
        open_versions.where(F.lit(bool(cuts))), source, ["transaction_id"]
    )
    target = target.groupBy("transaction_id").agg(
        F.count_if(hash_matches).alias("confirmed"),
        F.count_if(~hash_matches).alias("closed"),
        F.max_by(F.struct("id_cliente", "amount"), F.struct(*VERSION_ORDER)).alias(
            "newest"
        ),
    )
    outcome = (
        F.when(F.isnull("newest"), NEW)
        .when(F.isnull("cut"), DELETED)
        .when(F.col("confirmed") == 0, CORRECTED)
        .when(F.col("closed") > 0, TIDIED)
        .otherwise(UNCHANGED)
    )
    return target.join(source, "transaction_id", "full").select(
        "transaction_id",
        F.coalesce("cut.id_cliente", "newest.id_cliente").alias("id_cliente"),
        outcome.alias("outcome"),
        F.col("newest.amount").alias("stored_amount"),
        F.col("cut.amount").alias("cut_amount"),
        F.zeroifnull("closed").alias("versions_closed"),
        outcome.isin(NEW, CORRECTED).cast("bigint").alias("versions_added"),
    )


def changes_between(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return transactions that differ as of `start` and `end`, ignoring intermediate changes."""
    snapshots = get_state_as_of(history, start), get_state_as_of(history, end)
    return _compare_transactions(*snapshots, ["version_id", "amount"]).where(
        F.col("outcome") != UNCHANGED
    )


def diff_resent_files(
    files: Mapping[str, DataFrame], ledger: DataFrame, raw: DataFrame
) -> DataFrame:
    """Diff resent cut files against the data previously loaded under the same filenames.

    A file is compared only if the raw table still has staged rows for its load.
    """
    loads = list_usable_loads(
        raw, [load for load in list_ledger_loads(ledger) if load.filename in files]
    )
    loaded = with_cut_number(raw, loads).withColumn(
        "filename", lookup_source_file(loads, F.col("cut_no"))
    )
    landed = union_cuts(
        raw.sparkSession, {load.filename: files[load.filename] for load in loads}
    )
    resent = landed.withColumnRenamed("_source_file", "filename")
    old, new = (keep_last(identify(df), "filename") for df in (loaded, resent))
    return _compare_transactions(old, new, ["amount"], "filename").where(
        F.col("outcome") != UNCHANGED
    )


def compute_rollforward(raw: DataFrame) -> DataFrame:
    """Reconcile each cut's net amount to the previous cut's, broken down by change type."""
    cuts, outcome = list_cuts(raw), F.col("outcome")
    staged = stage_for_transaction_window(raw, cuts).withColumn("net", signed_amount())
    old_net = F.col("old.net")
    new_net = F.col("new.net")
    change_types = (NEW, CORRECTED, DELETED, UNCHANGED)
    rollforward = (
        diff_consecutive_snapshots(
            staged, "transaction_id", "row_hash", len(cuts), ["net"]
        )
        .groupBy("cut_no")
        .agg(
            *[
                F.count_if(outcome == change).alias(f"{change}_count")
                for change in change_types
            ],
            total(old_net).alias("opening_net"),
            total(F.when(outcome == NEW, new_net)).alias("added_net"),
            total(F.when(outcome == CORRECTED, new_net - old_net)).alias(
                "adjusted_net"
            ),
            total(F.when(outcome == DELETED, old_net)).alias("removed_net"),
            total(new_net).alias("closing_net"),
        )
    )
    return rollforward.select(
        lookup_batch_id(cuts, F.col("cut_no")).alias("_batch_id"),
        *rollforward.columns[1:],
    )


def find_reappearing_transactions(raw: DataFrame) -> DataFrame:
    """Return a row for each time a transaction reappears after missing one or more cuts."""
    cuts, cut_no = list_cuts(raw), F.col("cut_no")
    window = Window.partitionBy("transaction_id").orderBy(cut_no)
    last_seen = F.lag(cut_no).over(window)
    occurrences = stage_for_transaction_window(raw, cuts).select(
        "transaction_id",
        lookup_batch_id(cuts, cut_no).alias("return_batch_id"),
        lookup_batch_id(cuts, last_seen).alias("last_seen_batch_id"),
        (cut_no - last_seen - 1).alias("cuts_missed"),
        "id_cliente",
        (F.lag("row_hash").over(window) != F.col("row_hash")).alias("value_changed"),
    )
    reappearances = occurrences.where(F.col("cuts_missed") > 0)
    return reappearances.withColumn("transaction_id", hash_to_hex("transaction_id"))


def find_identical_cuts(raw: DataFrame) -> DataFrame:
    """Return every cut with the earliest prior cut that has identical content, if any.

    Content is compared by row count and an order-independent 128-bit fingerprint, which is as
    unlikely to collide by chance as the row hashes themselves.
    """
    cuts, cut_no = list_cuts(raw), F.col("cut_no")
    fingerprints = (
        stage_cuts(raw, cuts)
        .groupBy(cut_no)
        .agg(
            F.count("*").alias("staged_rows"),
            F.bit_xor(F.xxhash64("transaction_id", "row_hash")).alias("high_bits"),
            F.bit_xor(F.xxhash64("row_hash", "transaction_id")).alias("low_bits"),
        )
    )
    first_cut_no = F.min(cut_no).over(
        Window.partitionBy("staged_rows", "high_bits", "low_bits")
    )
    return fingerprints.select(
        lookup_batch_id(cuts, cut_no).alias("_batch_id"),
        cut_no,
        "staged_rows",
        F.when(first_cut_no < cut_no, lookup_batch_id(cuts, first_cut_no)).alias(
            "same_as_batch_id"
        ),
    )


def evaluate_deletion_guard(
    raw: DataFrame, max_missing_percent: float = 10
) -> DataFrame:
    """Reject each cut that is missing too many transactions from the last accepted cut.

    Each result determines the next baseline, so cuts are evaluated sequentially, using only counts.
    A single pass computes every cut's overlap with its predecessor. Only a cut that follows a
    rejected one needs an extra comparison, against just its baseline.
    """
    cuts = list_cuts(raw)
    sizes, overlaps = _count_sizes_and_overlaps(raw, cuts)
    results = [
        (first_cut.batch_id, sizes[1], None, None, True) for first_cut in cuts[:1]
    ]
    baseline = 1
    for cut_no, cut in enumerate(cuts[1:], start=2):
        if baseline != cut_no - 1:
            overlaps[cut_no] = _count_sizes_and_overlaps(
                raw, [cuts[baseline - 1], cut]
            )[1][2]
        missing_count = sizes[baseline] - overlaps[cut_no]
        accepted = missing_count * 100 <= sizes[baseline] * max_missing_percent
        baseline_id = cuts[baseline - 1].batch_id
        results.append(
            (cut.batch_id, sizes[cut_no], baseline_id, missing_count, accepted)
        )
        if accepted:
            baseline = cut_no
    return create_listing_df(raw.sparkSession, results, _GUARD_SCHEMA)


def count_missing_from_cut(open_versions: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row counting open transactions (`held`) and those not in `raw` (`missing`)."""
    open_ids = open_versions.select("transaction_id").distinct()
    source_ids = (
        identify(raw)
        .select("transaction_id")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return open_ids.join(source_ids, "transaction_id", "left").agg(
        F.count("*").alias("held"), F.count_if(F.isnull("found")).alias("missing")
    )


def _compare_transactions(
    old: DataFrame, new: DataFrame, output_cols: list[str], *extra_keys: str
) -> DataFrame:
    """Return each transaction's client, outcome, and old and new values of `output_cols`."""
    keys = [*extra_keys, "transaction_id"]
    value_cols = ["id_cliente", *(name for name in output_cols if name != "row_hash")]
    client_id = F.coalesce("new.id_cliente", "old.id_cliente").alias("id_cliente")
    diff = diff_snapshots(old, new, keys, "row_hash", value_cols)
    return diff.select(*keys, client_id, "outcome", *flatten_diff_columns(*output_cols))


def _count_sizes_and_overlaps(raw: DataFrame, cuts: Sequence[Cut]) -> tuple[dict, dict]:
    """Return transaction counts and overlaps with the previous cut, both keyed by cut number."""
    cut_numbers = F.col("cuts")
    occurrences = F.transform(
        cut_numbers,
        lambda cut_no, i: F.struct(
            cut_no.alias("cut_no"), F.get(cut_numbers, i - 1).alias("last_seen")
        ),
    )
    counts = collect_listing(
        identify(with_cut_number(raw, cuts))
        .groupBy(hash_to_binary("transaction_id"))
        .agg(F.sort_array(F.collect_set("cut_no")).alias("cuts"))
        .select(F.inline(occurrences))
        .groupBy("cut_no")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("last_seen") == F.col("cut_no") - 1).alias("shared"),
        )
    )
    return tuple(
        {row["cut_no"]: row[name] for row in counts} for name in ("size", "shared")
    )
