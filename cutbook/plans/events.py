"""Label the versions of a history as new, corrected or deleted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cutbook.operators.changes import find_version_runs
from cutbook.operators.joins import broadcast_if_small
from cutbook.operators.ordering import with_lag_and_lead
from cutbook.operators.ranges import with_bucket_index
from cutbook.operators.rows import deduplicate, duplicate_matching_rows
from cutbook.plans.cuts import (
    Cut,
    lookup_batch_id,
    lookup_source_file,
    list_ledger_loads,
    stage_by_transaction,
    lookup_load_time,
)
from cutbook.schemas import (
    CORRECTED,
    DELETED,
    EVENT_COLUMNS,
    NEW,
    VALIDITY_COLUMNS,
    VERSION_ORDER,
)


def with_adjacent_versions(
    history: DataFrame, *extra_columns: str, most_versions: int | None = None
) -> DataFrame:
    """Add the previous and next versions of the same transaction to each row.

    The `previous` and `next` structs hold the validity columns and `extra_columns`. `ends_deleted`
    flags a version that was closed without an immediate successor. `starts_new` flags a first
    version, or one that follows such a deletion.

    Passing `most_versions`, the maximum version count per transaction, can skip skew detection.
    """
    columns = [*VALIDITY_COLUMNS, *extra_columns]
    versions = with_lag_and_lead(
        history, ["transaction_id"], VERSION_ORDER, columns, most_versions
    )
    gap_before = F.coalesce(
        F.col("previous.valid_to") < F.col("valid_from"), F.lit(False)
    )
    gap_after = F.col("next").isNull() | (F.col("next.valid_from") > F.col("valid_to"))
    return versions.withColumns(
        {
            "starts_new": F.col("previous").isNull() | gap_before,
            "ends_deleted": F.col("valid_to").isNotNull() & gap_after,
        }
    )


def get_first_versions(history: DataFrame) -> DataFrame:
    """Return the earliest version of each transaction."""
    return deduplicate(history, ["transaction_id"], VERSION_ORDER)


def with_deletion_flag(history: DataFrame) -> DataFrame:
    """Cast `is_deleted` to boolean, defaulting to false if the column is missing.

    String values are parsed ignoring case and surrounding spaces. Invalid values become false.
    """
    parsed_flag = (
        F.col("is_deleted").try_cast("boolean")
        if "is_deleted" in history.columns
        else None
    )
    return history.withColumn(
        "is_deleted", F.coalesce(F.lit(parsed_flag), F.lit(False))
    )


def get_first_version_per_client(history: DataFrame) -> DataFrame:
    """Return the earliest version for each client. Requires an `is_deleted` column."""
    order_by = ["valid_from", "transaction_id", "version_id", "is_deleted"]
    return deduplicate(history, ["id_cliente"], order_by)


def label_by_transaction(
    history: DataFrame, ledger: DataFrame, most_versions: int | None = None
) -> DataFrame:
    """Label each version with its event type and add a tombstone for each deletion.

    A tombstone copies the last values, is valid until the transaction is reinserted, and is
    attributed to the latest load before the deletion. A reinsertion is labelled new. See
    `with_adjacent_versions` for `most_versions`.
    """
    loads = list_ledger_loads(ledger)
    is_deleted = F.col("is_deleted")
    load_times = [load.at for load in loads]
    versions = with_adjacent_versions(history, most_versions=most_versions)
    rows = duplicate_matching_rows(versions, F.col("ends_deleted"), "is_deleted")
    tombstone_values = {
        "_source_file": lookup_source_file(loads, F.col("load_no")),
        "_batch_id": lookup_batch_id(loads, F.col("load_no")),
        "valid_from": F.col("valid_to"),
        "valid_to": F.col("next.valid_from"),
    }
    return (
        with_bucket_index(
            rows, "load_no", F.col("valid_to"), load_times, TimestampType()
        )
        .withColumns(_update_where(is_deleted, tombstone_values))
        .withColumn("event_type", _event_type(is_deleted, F.col("starts_new")))
        .select("version_id", *EVENT_COLUMNS)
    )


def label_by_client(history: DataFrame) -> DataFrame:
    """Label each version, treating only a client's first as new to match legacy reports.

    No tombstones are added. Later rows already flagged `is_deleted` are labelled deleted.
    """
    flagged = with_deletion_flag(history)
    join_keys = ["transaction_id", "version_id", "is_deleted"]
    first_versions = get_first_version_per_client(flagged).select(
        *join_keys, F.lit(NEW).alias("event_type")
    )
    default_event_type = F.when(F.col("is_deleted"), DELETED).otherwise(CORRECTED)
    labelled = flagged.join(broadcast_if_small(first_versions), join_keys, "left")
    return labelled.withColumn(
        "event_type", F.coalesce("event_type", default_event_type)
    )


def extend_labelled_history(
    open_rows: DataFrame, raw: DataFrame, cuts: Sequence[Cut]
) -> DataFrame:
    """Apply new cuts to a labelled history's open rows, closing superseded rows and adding events.

    The open rows represent the state after all earlier cuts. Live rows are treated as cut 0 and
    tombstones as cut -1, so that a tombstone's run never extends into the new cuts.
    """
    cut_no = F.col("cut_no")
    end_cut = F.col("end_cut")
    is_tombstone = F.col("is_tombstone")
    stored = open_rows.withColumn(
        "cut_no", F.when(F.col("is_deleted"), -1).otherwise(0)
    )
    # New rows look up their lineage in `cuts`, so only the lineage of stored rows is shuffled.
    lineage_aliases = {"_source_file": "stored_file", "_batch_id": "stored_batch_id"}
    rows = stage_by_transaction(
        raw, cuts, earlier=stored.withColumnsRenamed(lineage_aliases)
    )
    rows = rows.withColumns(
        {name: F.col(alias) for name, alias in lineage_aliases.items()}
    )
    window = Window.partitionBy("transaction_id").orderBy(cut_no)
    runs = find_version_runs(rows, "transaction_id", "row_hash").withColumns(
        {
            "starts_new": ~F.lag(end_cut).over(window).eqNullSafe(cut_no),
            "next_cut": F.lead(cut_no).over(window),
        }
    )
    needs_tombstone = end_cut.between(1, len(cuts)) & ~F.col("next_cut").eqNullSafe(
        end_cut
    )
    opening_cut = F.when(is_tombstone, end_cut).otherwise(cut_no)
    closing_cut = F.when(F.col("is_deleted"), F.col("next_cut")).otherwise(end_cut)
    new_row_values = {
        "_source_file": lookup_source_file(cuts, opening_cut),
        "_batch_id": lookup_batch_id(cuts, opening_cut),
        "valid_from": lookup_load_time(cuts, opening_cut),
        "is_deleted": is_tombstone,
        "event_type": _event_type(is_tombstone, F.col("starts_new")),
    }
    return (
        duplicate_matching_rows(runs, needs_tombstone, "is_tombstone")
        .withColumns(_update_where(opening_cut > 0, new_row_values))
        .withColumn("valid_to", lookup_load_time(cuts, closing_cut))
        .select(*EVENT_COLUMNS)
    )


def _event_type(is_deleted: Column, is_new: Column) -> Column:
    return F.when(is_deleted, DELETED).when(is_new, NEW).otherwise(CORRECTED)


def _update_where(condition: Column, values: dict[str, Column]) -> dict[str, Column]:
    """Build column expressions that set `values` on matching rows and leave the rest unchanged."""
    return {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in values.items()
    }
