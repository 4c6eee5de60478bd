"""Trace rows across layers to show where they were changed, dropped or duplicated."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutbook.functions.hashing import SEPARATOR
from cutbook.functions.instants import is_open
from cutbook.operators.ordering import nulls_last, with_row_number
from cutbook.operators.rows import duplicate_matching_rows
from cutbook.plans.events import label_by_client
from cutbook.plans.staging import stage
from cutbook.scratch import materialize

_DETAIL_COLUMNS = (
    "product",
    "fund",
    "type",
    "description",
    "commercial_name",
    "_source_file",
)


def trace_client(raw: DataFrame, history_df: DataFrame, client_id: str) -> DataFrame:
    """Return a client's raw, staging, snapshot and history rows, numbered by date in each layer."""
    client_raw_df, staged_df, versions_df = _get_client_layers(
        client_id, raw, history_df
    )
    layers = [
        _to_trace_rows("raw", client_raw_df, "_row_index", "date"),
        _to_trace_rows("staging", staged_df, "_row_index", "movement_date"),
        _to_trace_rows(
            "history", label_by_client(versions_df), "version_id", "movement_date"
        ),
    ]
    # Row numbering reads its input several times, so materialize to avoid rescanning raw.
    combined_df = materialize(reduce(DataFrame.unionByName, layers))
    order_by = [*nulls_last("date_text"), "_loaded_at", "record_id"]
    numbered_df = with_row_number(combined_df, ["layer"], order_by, "position")
    # The snapshot has the same rows and order as the history, without the event labels.
    is_snapshot = F.col("unlabelled")
    return duplicate_matching_rows(
        numbered_df, F.col("layer") == "history", "unlabelled"
    ).select(
        F.when(is_snapshot, "snapshot").otherwise(F.col("layer")).alias("layer"),
        "record_id",
        "position",
        "date_text",
        "amount_text",
        *_DETAIL_COLUMNS,
        F.when(~is_snapshot, F.col("event_type")).alias("event_type"),
    )


def count_rows_by_layer(
    raw: DataFrame, history_df: DataFrame, client_id: str | None = None
) -> DataFrame:
    """Count rows per client in each layer. Raw variants of a client id are counted separately."""
    client_raw_df, staged_df, versions_df = _get_client_layers(
        client_id, raw, history_df
    )
    one = F.lit(1)
    layers = [
        client_raw_df.select("id_cliente", one.alias("raw_rows")),
        staged_df.select("id_cliente", one.alias("staged_rows")),
        versions_df.select(
            "id_cliente",
            one.alias("version_rows"),
            F.when(is_open(), one).alias("current_rows"),
        ),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), layers
    )
    return combined_df.groupBy("id_cliente").agg(
        *[F.count(name).alias(name) for name in combined_df.columns[1:]]
    )


def _get_client_layers(
    client_id: str | None, raw: DataFrame, history_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a client's raw rows, staged rows and versions, or all clients' for None."""
    if client_id is None:
        return raw, stage(raw), history_df
    is_client = F.col("id_cliente") == client_id
    # Safe to prefilter: a row is only deduplicated against rows with the same hash input prefix.
    candidates_df = raw.where(
        F.col("id_cliente").contains(client_id.split(SEPARATOR)[0])
    )
    return (
        raw.where(is_client),
        stage(candidates_df).where(is_client),
        history_df.where(is_client),
    )


def _to_trace_rows(
    layer: str, df: DataFrame, id_column: str, date_column: str
) -> DataFrame:
    event_type = F.col("event_type") if "event_type" in df.columns else F.lit(None)
    return df.select(
        F.lit(layer).alias("layer"),
        F.col(id_column).alias("record_id"),
        F.col(date_column).cast("string").alias("date_text"),
        F.col("amount").cast("string").alias("amount_text"),
        *_DETAIL_COLUMNS,
        event_type.cast("string").alias("event_type"),
        "_loaded_at",
    )
