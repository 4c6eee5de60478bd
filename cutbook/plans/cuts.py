"""List, order and stage cuts (snapshots of the source feed).

There is about one cut a day, so the sequence is kept as a Python list. Batch ids are then pushed
down to the scans as literals, so a job on the latest cuts reads no business columns from the rest.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from cutbook.functions.hashing import hash_to_binary, row_hash, transaction_id
from cutbook.functions.literals import array_literal
from cutbook.listings import collect_listing, create_listing_df
from cutbook.operators.skew import hot_keys, sample_keys
from cutbook.plans.staging import cleaned_values, has_client, identify, keep_last, stage


class Cut(NamedTuple):
    """A single load of a source file. Cuts sort by load time, then batch id."""

    at: datetime
    batch_id: str
    filename: str


def list_cuts(raw: DataFrame) -> list[Cut]:
    """List the loads with staged rows, in order. Skip unusable files so they cause no deletions.

    A load's time and file name are the maximum values among its staged rows. They are normally
    constant within a load, so only loads in which they vary need to be staged.
    """
    cuts, inconsistent_ids = _collect_load_metadata(raw.where(has_client()))
    if inconsistent_ids:
        cuts |= _collect_load_metadata(
            stage(raw.where(F.col("_batch_id").isin(inconsistent_ids)))
        )[0]
    return sorted(cuts.values())


def list_raw_loads(raw: DataFrame) -> list[Cut]:
    """List the loads with raw rows, usable or not, in order. Only lineage columns are read."""
    return sorted(_collect_load_metadata(raw)[0].values())


def list_latest_cuts(raw: DataFrame, loads: Sequence[Cut], count: int) -> list[Cut]:
    """Return the last `count` cuts of `list_cuts`, checking `list_raw_loads` output newest first.

    A cut never sorts after its raw load, so the search stops once no remaining load can be newer
    than the selected cuts.
    """
    pending_loads, cuts = list(loads), []
    while pending_loads:
        num_needed = count - sum(cut > pending_loads[-1] for cut in cuts)
        if num_needed <= 0:
            break
        cuts += list_cuts(filter_by_loads(raw, pending_loads[-num_needed:]))
        del pending_loads[-num_needed:]
    return sorted(cuts)[-count:]


def list_ledger_loads(ledger: DataFrame) -> list[Cut]:
    """List all loads in the ledger, including empty ones, ordered by time and then file name."""
    entries = collect_listing(ledger.select("processed_at", "batch_id", "filename"))
    loads = [Cut(*entry.values()) for entry in entries]
    return sorted(loads, key=lambda load: (load.at, load.filename))


def filter_by_loads(raw: DataFrame, loads: Sequence[Cut]) -> DataFrame:
    """Return the raw rows that belong to the given loads."""
    return raw.where(F.col("_batch_id").isin([load.batch_id for load in loads]))


def list_usable_loads(raw: DataFrame, loads: Sequence[Cut]) -> list[Cut]:
    """Return the subset of `loads` that have staged rows."""
    batch_ids = filter_by_loads(raw, loads).where(has_client()).select("_batch_id")
    batch_rows = (
        batch_ids.take(1) if len(loads) == 1 else collect_listing(batch_ids.distinct())
    )
    usable_ids = {row["_batch_id"] for row in batch_rows}
    return [load for load in loads if load.batch_id in usable_ids]


def with_cut_number(raw: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    """Filter raw rows to the given cuts and add `cut_no`, the cut's 1-based index in `cuts`."""
    rows = filter_by_loads(raw, cuts)
    if len(cuts) == 1:
        return rows.withColumn("cut_no", F.lit(1))
    lookup_rows = [(cut_no, cut.batch_id) for cut_no, cut in enumerate(cuts, start=1)]
    cut_lookup = create_listing_df(
        raw.sparkSession, lookup_rows, "cut_no int, _batch_id string"
    )
    return rows.join(F.broadcast(cut_lookup), "_batch_id")


def stage_cuts(raw: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    """Stage the given cuts for comparison, adding `cut_no` and converting both hashes to binary."""
    binary_hashes = {
        name: hash_to_binary(name) for name in ("transaction_id", "row_hash")
    }
    return keep_last(
        identify(with_cut_number(raw, cuts)).withColumns(binary_hashes), "cut_no"
    )


def stage_for_transaction_window(raw: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    """Like `stage_cuts`, but partition by transaction so a later window can reuse the shuffle."""
    binary_hashes = {
        name: hash_to_binary(name) for name in ("transaction_id", "row_hash")
    }
    rows = _clean_and_reduce_hot_keys(raw, cuts).withColumns(binary_hashes)
    return keep_last(rows.repartition("transaction_id"), "cut_no")


def stage_by_transaction(
    raw: DataFrame, cuts: Sequence[Cut], earlier: DataFrame | None = None
) -> DataFrame:
    """Stage the given cuts with `cut_no`, for jobs that track full rows across cuts.

    Deduplication and change tracking share one shuffle by transaction. `earlier` adds cleaned rows
    from before the first cut, with a `cut_no` below 1. Their existing ids are preserved.
    """
    # Hashes do not compress, so drop them before the shuffle and recompute them afterwards.
    rows = _clean_and_reduce_hot_keys(raw, cuts).drop("transaction_id")
    key = transaction_id()
    if earlier is not None:
        rows = rows.unionByName(earlier, allowMissingColumns=True)
        key = F.coalesce("transaction_id", key)
    repartitioned = (
        rows.drop("row_hash").repartition(key).withColumn("transaction_id", key)
    )
    return keep_last(repartitioned, "cut_no").withColumn("row_hash", row_hash())


def lookup_load_time(cuts: Sequence[Cut], cut_no: Column) -> Column:
    """Return the load time for `cut_no`, or null if there is no such cut."""
    return F.get(array_literal([cut.at for cut in cuts], TimestampType()), cut_no - 1)


def lookup_batch_id(cuts: Sequence[Cut], cut_no: Column) -> Column:
    """Return the batch id for `cut_no`, or null if there is no such cut."""
    return F.get(
        array_literal([cut.batch_id for cut in cuts], StringType()), cut_no - 1
    )


def lookup_source_file(cuts: Sequence[Cut], cut_no: Column) -> Column:
    """Return the source file name for `cut_no`, or null if there is no such cut."""
    return F.get(
        array_literal([cut.filename for cut in cuts], StringType()), cut_no - 1
    )


def _clean_and_reduce_hot_keys(raw: DataFrame, cuts: Sequence[Cut]) -> DataFrame:
    """Clean the cuts' rows and deduplicate transactions with too many rows for a single task.

    Hot keys are split off by client, since that does not require cleaning the rows first. They are
    deduplicated in a separate shuffle, which drops duplicates map-side.
    """
    sample = identify(sample_keys(filter_by_loads(raw, cuts)))
    rows = with_cut_number(raw, cuts)
    hot_clients = {
        key.id_cliente for key in hot_keys(sample, ["id_cliente", "transaction_id"])
    }
    if not hot_clients:
        return identify(rows)
    is_hot_client = cleaned_values()["id_cliente"].isin(sorted(hot_clients))
    deduplicated = keep_last(identify(rows.where(is_hot_client)), "cut_no")
    return identify(rows.where(~is_hot_client)).unionByName(deduplicated)


def _collect_load_metadata(rows: DataFrame) -> tuple[dict[str, Cut], set[str]]:
    """Return loads keyed by batch id, and the ids with inconsistent load times or file names."""
    # Pre-aggregate by file to avoid sorting every row, as max() on a string column requires.
    file_stats = rows.groupBy("_batch_id", "_source_file").agg(
        F.min("_loaded_at").alias("first"), F.max("_loaded_at").alias("last")
    )
    metadata_varies = (F.min("first") != F.max("last")) | (F.count("*") > 1)
    batch_stats = file_stats.groupBy("_batch_id").agg(
        F.max("last"), F.max("_source_file"), metadata_varies
    )
    loads, inconsistent_ids = {}, set()
    for load in collect_listing(batch_stats):
        batch_id, loaded_at, filename, is_inconsistent = load.values()
        loads[batch_id] = Cut(loaded_at, batch_id, filename)
        if is_inconsistent:
            inconsistent_ids.add(batch_id)
    return loads, inconsistent_ids
