"""Feed quality metrics from the history: corrections, reverts, key changes and late arrivals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutbook.functions.instants import is_open, seconds_between, utc_date
from cutbook.operators.components import find_component_roots
from cutbook.operators.joins import broadcast_if_small, lookup_join
from cutbook.operators.medians import lower_median
from cutbook.operators.rows import duplicate_matching_rows
from cutbook.plans.events import get_first_versions, with_adjacent_versions
from cutbook.schemas import CORRECTED, DELETED, KEY_COLUMNS, VALUE_COLUMNS
from cutbook.scratch import materialize

# Any span between two timestamps with four-digit years, in seconds, fits in this many bits.
_LIFETIME_BITS = 40


def correction_details(history: DataFrame) -> DataFrame:
    """Return one row per column changed by a correction, with old and new values as strings."""
    corrections = with_adjacent_versions(history, *VALUE_COLUMNS).where(
        ~F.col("starts_new")
    )
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"previous.{name}").cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in VALUE_COLUMNS
    ]
    return (
        corrections.select("*", F.inline(F.array(*value_pairs)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "version_id",
            "column_name",
            "transaction_id",
            "_source_file",
            F.col("valid_from").alias("corrected_at"),
            "old_value",
            "new_value",
        )
    )


def reverted_corrections(history: DataFrame) -> DataFrame:
    """Find corrections reverted by the next correction, and how long each was in effect."""
    corrected_twice = ~F.col("starts_new") & ~F.col("ends_deleted")
    previous_hash = F.col("previous.row_hash")
    is_reverted = (F.col("next.row_hash") == previous_hash) & (
        F.col("row_hash") != previous_hash
    )
    corrected_at = F.col("valid_from")
    reverted_at = F.col("next.valid_from")
    return (
        with_adjacent_versions(history, "row_hash", "amount")
        .where(corrected_twice & is_reverted)
        .select(
            "version_id",
            "transaction_id",
            F.col("amount").alias("withdrawn_amount"),
            F.col("next.amount").alias("restored_amount"),
            corrected_at.alias("corrected_at"),
            reverted_at.alias("reverted_at"),
            seconds_between(corrected_at, reverted_at).alias("seconds_in_force"),
        )
    )


def rekeyed_transactions(history: DataFrame) -> DataFrame:
    """Find delete/insert pairs that represent a key correction to a single movement.

    A pair must match one-to-one on client, values and timestamp. Both sides are counted in one
    aggregation, so a large ambiguous group is never expanded into pairs.
    """
    key_columns = KEY_COLUMNS[1:]
    is_deletion = F.col("ends")
    version = F.struct("version_id", "transaction_id", *key_columns)
    event_time = F.when(is_deletion, F.col("valid_to")).otherwise(F.col("valid_from"))
    versions = with_adjacent_versions(history).where(F.col("amount").isNotNull())
    changed_fields = [
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in key_columns
    ]
    return (
        duplicate_matching_rows(versions, F.col("ends_deleted"), "ends")
        .where(is_deletion | F.col("starts_new"))
        .groupBy("row_hash", "id_cliente", event_time.alias("changed_at"))
        .agg(
            F.count("*").alias("events"),
            F.max(F.when(is_deletion, version)).alias("old"),
            F.max(F.when(~is_deletion, version)).alias("new"),
        )
        .where(F.col("events") == 2)
        .where(F.col("old.transaction_id") != F.col("new.transaction_id"))
        .select(
            F.col("old.version_id").alias("old_version_id"),
            F.col("new.version_id").alias("new_version_id"),
            F.col("old.transaction_id").alias("old_transaction_id"),
            F.col("new.transaction_id").alias("new_transaction_id"),
            "id_cliente",
            "changed_at",
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
        )
    )


def movement_lineage(history: DataFrame) -> DataFrame:
    """Assign each transaction a `movement_id` that is stable across key corrections."""
    edges = rekeyed_transactions(history)
    roots = find_component_roots(edges, "old_transaction_id", "new_transaction_id")
    id_mapping = roots.toDF("transaction_id", "movement_id").union(
        roots.select("root", "root")
    )
    transactions = (
        history.groupBy("transaction_id")
        .agg(F.bool_or(is_open()).alias("is_open"))
        .join(broadcast_if_small(id_mapping.distinct()), "transaction_id", "left")
    )
    chains = (
        transactions.where(F.col("movement_id").isNotNull())
        .groupBy("movement_id")
        .agg(
            F.count("*").alias("chain_length"),
            F.bool_or("is_open").alias("chain_is_open"),
        )
    )
    movements = transactions.withColumn(
        "movement_id", F.coalesce("movement_id", "transaction_id")
    )
    return lookup_join(movements, chains, ["movement_id"]).select(
        "transaction_id",
        "movement_id",
        F.coalesce("chain_length", F.lit(1)).alias("id_count"),
        F.coalesce("chain_is_open", "is_open").alias("is_live"),
    )


def summarize_arrival_delays(history: DataFrame) -> DataFrame:
    """Return the distribution of days from business date to first arrival, per product.

    The day of the initial load is excluded because it contains the historical backfill.
    """
    arrival_date = utc_date(F.col("valid_from"))
    first_load_date = history.select(utc_date(F.min("valid_from"))).scalar()
    delays = (
        get_first_versions(history)
        .where(F.col("movement_date").isNotNull() & (arrival_date > first_load_date))
        .groupBy(
            "product", F.datediff(arrival_date, "movement_date").alias("delay_days")
        )
        .agg(F.count("*").alias("transaction_count"))
    )
    window = Window.partitionBy("product")
    total_count = F.sum("transaction_count")
    share = total_count.over(window.orderBy("delay_days")) / total_count.over(window)
    return delays.withColumn("cumulative_share", share)


def version_lifetimes(history: DataFrame) -> DataFrame:
    """Return the version count and the median and maximum lifetime per product and outcome."""
    group_keys = ["product", "outcome"]
    outcome = (
        F.when(is_open(), "open")
        .when(F.col("ends_deleted"), DELETED)
        .otherwise(CORRECTED)
    )
    duration = F.greatest(
        seconds_between(F.col("valid_from"), F.col("valid_to")), F.lit(0)
    )
    lifetimes = materialize(
        with_adjacent_versions(history)
        .groupBy(
            "product",
            outcome.alias("outcome"),
            F.when(~is_open(), duration).alias("seconds"),
        )
        .agg(F.count("*").alias("versions"))
    )
    counts = lifetimes.groupBy(*group_keys).agg(
        F.sum("versions").alias("version_count"), F.max("seconds").alias("max_seconds")
    )
    medians = lower_median(
        lifetimes, group_keys, F.col("seconds"), _LIFETIME_BITS, F.col("versions")
    )
    return lookup_join(counts, medians, group_keys).select(
        *group_keys,
        "version_count",
        F.col("median").alias("median_seconds"),
        "max_seconds",
    )
