"""End-of-run data quality checks, and audits that list the issues in each layer."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions.cleaning import is_blank, normalize_label, normalize_name
from cutbook.functions.hashing import (
    hash_columns,
    has_hash_collision_risk,
    hash_to_binary,
    row_hash,
    transaction_id,
    hash_to_hex,
)
from cutbook.functions.instants import is_open, utc_date
from cutbook.functions.money import signed_amount, total
from cutbook.operators import checks
from cutbook.operators.checks import WARN
from cutbook.operators.joins import lookup_join
from cutbook.plans.events import with_adjacent_versions
from cutbook.plans.staging import (
    TYPE_SPELLINGS,
    clean,
    cleaned_values,
    has_client,
    identify,
    stage,
)
from cutbook.schemas import (
    CORRECTED,
    DELETED,
    INFLOW,
    KEY_COLUMNS,
    NEW,
    OUTFLOW,
    TOTAL_TYPE,
    VALIDITY_COLUMNS,
    VALUE_COLUMNS,
)
from cutbook.scratch import materialize

log = logging.getLogger(__name__)


def staging_checks() -> list[checks.Check]:
    """Return the checks for staged rows. Bad values that cleaning tolerates only cause warnings."""
    return [
        checks.not_null("id_cliente"),
        checks.not_null("row_hash"),
        checks.not_null("amount", WARN),
        checks.accepted_values("type", [INFLOW, OUTFLOW], WARN),
        checks.forbid("amount_not_zero_when_typed", _is_typed_zero(), WARN),
    ]


def current_checks() -> list[checks.Check]:
    """Return the checks for the current state."""
    return [checks.not_null("id_cliente")]


def history_checks() -> list[checks.Check]:
    """Return the checks for the labelled history."""
    return [
        checks.not_null("id_cliente"),
        checks.accepted_values("event_type", [NEW, CORRECTED, DELETED]),
    ]


def get_staged_check_candidates(raw: DataFrame) -> DataFrame:
    """Return the staged rows that may fail a check, in one pass over the checked columns."""
    return stage(raw).where(checks.is_suspect(staging_checks()))


def check_layers(
    staged: DataFrame, current: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Run the standard checks and return their report; raises ChecksFailed on an error."""
    suite = {
        "staging": staging_checks(),
        "current": current_checks(),
        "history": history_checks(),
    }
    layers = {"staging": staged, "current": current, "history": labelled}
    return checks.enforce_checks(checks.evaluate_checks(layers, suite))


def find_zero_amount_movements(raw: DataFrame) -> DataFrame:
    """Return staged rows with a type and a zero amount, logging a warning if there are any."""
    columns = [
        "_batch_id",
        "transaction_id",
        "id_cliente",
        "product",
        "fund",
        "amount",
        "type",
    ]
    zero_amount_df = materialize(stage(raw).where(_is_typed_zero()).select(*columns))
    if row_count := zero_amount_df.count():
        log.warning("%d staged movements have a type and an amount of zero", row_count)
    return zero_amount_df


def find_duplicate_transactions(live_df: DataFrame) -> DataFrame:
    """Return transactions that are duplicated in the current state and so are double-counted."""
    return checks.unique(["transaction_id"]).offenders(live_df)


def find_unaccepted_types(raw: DataFrame) -> DataFrame:
    """Return the `type` values that staging does not recognize, with occurrence counts."""
    accepted_values = [
        spelling for spellings in TYPE_SPELLINGS.values() for spelling in spellings
    ]
    return (
        raw.withColumn("type_value", normalize_name(F.col("type")))
        .where(~F.col("type_value").isin(accepted_values))
        .groupBy("type_value")
        .agg(*_prevalence_aggregates())
    )


def rejected_values(raw: DataFrame) -> DataFrame:
    """Return a row per client, date, amount or type that is null after cleaning, with the reason."""
    cleaned_exprs = cleaned_values()
    cleaned_exprs["date"] = cleaned_exprs["movement_date"]
    rejections = [
        F.when(
            cleaned_exprs[name].isNull(),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")),
        )
        for name in ("id_cliente", "date", "amount", "type")
    ]
    reason = F.when(is_blank(F.col("fault.raw_value")), "missing").otherwise("invalid")
    return (
        raw.withColumn("fault", F.explode(F.array(*rejections)))
        .where(F.col("fault").isNotNull())
        .select(
            "_row_index",
            "fault.column_name",
            "_batch_id",
            "fault.raw_value",
            reason.alias("reason"),
            (~has_client()).alias("row_dropped"),
        )
    )


def unreadable_formats(raw: DataFrame) -> DataFrame:
    """Return the format patterns of unparseable dates and amounts, with occurrence counts.

    A pattern has `a` for a word, and `9` for each digit of a date or run of digits in an amount.
    """
    cleaned_exprs = cleaned_values()

    def describe_parse_failure(
        name: str, parsed_value: Column, digit_regex: str
    ) -> Column:
        pattern = F.regexp_replace(
            F.regexp_replace(name, r"\p{L}+", "a"), digit_regex, "9"
        )
        failure = F.struct(
            F.lit(name).alias("column_name"),
            pattern.alias("shape"),
            F.col(name).alias("text"),
        )
        return F.when(parsed_value.isNull() & ~is_blank(F.col(name)), failure)

    parse_failures = F.array(
        describe_parse_failure("date", cleaned_exprs["movement_date"], r"\d"),
        describe_parse_failure("amount", cleaned_exprs["amount"], r"\d+"),
    )
    return (
        raw.withColumn("fault", F.explode(parse_failures))
        .where(F.col("fault").isNotNull())
        .groupBy("fault.column_name", "fault.shape")
        .agg(F.min("fault.text").alias("example"), *_prevalence_aggregates())
    )


def product_spellings(live_df: DataFrame) -> DataFrame:
    """Return case or whitespace variants of a more frequent product name, with their net amounts."""
    products_df = live_df.groupBy("product").agg(
        F.count("*").alias("transaction_count"),
        total(signed_amount()).alias("net_amount"),
    )
    label = normalize_label(F.col("product"))
    spellings_df = materialize(products_df.withColumn("label", label)).dropna(
        subset="label"
    )
    most_frequent = F.min_by(
        "product", F.struct(-F.col("transaction_count"), "product")
    )
    canonical_df = spellings_df.groupBy("label").agg(
        most_frequent.alias("usual_spelling")
    )
    return (
        lookup_join(spellings_df, canonical_df, ["label"], "inner")
        .where(F.col("product") != F.col("usual_spelling"))
        .select("product", "usual_spelling", "transaction_count", "net_amount")
    )


def daily_faults(raw: DataFrame) -> DataFrame:
    """Count the rows with each data quality issue per load date. Supports streaming input."""
    null_count_columns = {
        "no_client": "id_cliente",
        "no_date": "movement_date",
        "no_amount": "amount",
        "no_type": "type",
    }
    return (
        clean(raw)
        .groupBy(utc_date(F.col("_loaded_at")).alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(F.isnull(column)).alias(name)
                for name, column in null_count_columns.items()
            ],
            F.count_if(_is_typed_zero()).alias("zero_typed"),
        )
    )


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return keys duplicated within a load, with the amount that deduplication drops."""
    retained_amount = F.zeroifnull(F.max_by("amount", "_row_index"))
    return (
        identify(raw)
        .groupBy("_batch_id", hash_to_binary("transaction_id").alias("transaction_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(hash_to_binary("row_hash")).alias("value_count"),
            F.max("_row_index").alias("kept_row_index"),
            (F.zeroifnull(F.sum("amount")) - retained_amount)
            .cast(TOTAL_TYPE)
            .alias("dropped_amount"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("transaction_id", hash_to_hex("transaction_id"))
    )


def find_hash_ambiguities(raw: DataFrame) -> DataFrame:
    """Return hash collisions caused by different value combinations producing the same hash input.

    Only free text can make that input ambiguous, so rows with no collision risk are filtered out
    before cleaning.
    """

    def find_collisions(hash_kind: str, columns: Sequence[str]) -> DataFrame:
        return (
            clean(raw.where(has_client() & has_hash_collision_risk(columns)))
            .groupBy(*columns)
            .count()
            .groupBy(
                F.lit(hash_kind).alias("hash_kind"),
                hash_columns(columns).alias("hash_value"),
            )
            .agg(
                F.count("*").alias("combination_count"),
                F.sum("count").alias("row_count"),
            )
            .where(F.col("combination_count") > 1)
        )

    return find_collisions("transaction_id", KEY_COLUMNS).union(
        find_collisions("row_hash", VALUE_COLUMNS)
    )


def find_hash_mismatches(history: DataFrame) -> DataFrame:
    """Return versions whose stored hashes differ from the recomputed ones."""
    versions_df = history.select(
        "version_id",
        "transaction_id",
        transaction_id().alias("expected_transaction_id"),
        "row_hash",
        row_hash().alias("expected_row_hash"),
    )
    return versions_df.where(
        (F.col("transaction_id") != F.col("expected_transaction_id"))
        | (F.col("row_hash") != F.col("expected_row_hash"))
    )


def history_violations(history: DataFrame) -> DataFrame:
    """Return one row per version and violated SCD Type 2 rule; empty if the history is valid."""
    columns = ["version_id", "violation", "transaction_id", *VALIDITY_COLUMNS]
    start = F.col("valid_from")
    end = F.col("valid_to")
    overlaps_next = F.col("next").isNotNull() & (
        is_open() | (end > F.col("next.valid_from"))
    )
    violations = F.array(
        F.when(overlaps_next, "overlaps_next"), F.when(end <= start, "empty_interval")
    )
    interval_checks_df = with_adjacent_versions(history).withColumn(
        "violation", F.explode(violations)
    )

    live_df = history.where(is_open())
    duplicates_df = lookup_join(
        live_df, find_duplicate_transactions(live_df), ["transaction_id"], "inner"
    )
    multiple_open_df = duplicates_df.withColumn("violation", F.lit("several_open"))
    return (
        interval_checks_df.select(*columns)
        .where(F.col("violation").isNotNull())
        .union(multiple_open_df.select(*columns))
    )


def _prevalence_aggregates() -> list[Column]:
    """Return aggregates for an issue's row count, load count and earliest load time."""
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("_batch_id").alias("batch_count"),
        F.min("_loaded_at").alias("first_loaded_at"),
    ]


def _is_typed_zero() -> Column:
    return F.col("type").isNotNull() & (F.col("amount") == 0)
