"""Read service queries: pagination, client lookups, and their batch forms for a request log."""

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutbook.functions.money import total
from cutbook.operators.joins import lookup_join
from cutbook.operators.ordering import nulls_last, with_row_number, with_running_totals
from cutbook.operators.paging import paginate
from cutbook.plans.history import to_validity_deltas, signed_delta
from cutbook.plans.marts import build_current_transactions
from cutbook.schemas import AMOUNT_TYPE, BUSINESS_COLUMNS, TOTAL_TYPE

CLIENT_ORDER = ("id_cliente", "transaction_id", "version_id")
DEFAULT_PAGE_SIZE = 100
PAGE_ENDPOINT = "/transactions"
CLIENT_ENDPOINT = "/transactions_by_client"
LEDGER_ENDPOINT = "/files_processed"
OK = "ok"
REJECTED = "rejected"
NOT_FOUND = "not_found"


class ClientNotFound(UserWarning):
    """The client is unknown, or all their transactions have been deleted."""


def transactions_page(
    live_df: DataFrame, limit: int = DEFAULT_PAGE_SIZE, offset: int = 0
) -> DataFrame:
    """Return a page of current transactions. The sort key is unique, so pages never overlap."""
    return paginate(build_current_transactions(live_df), CLIENT_ORDER, limit, offset)


def get_client_transactions(
    live_df: DataFrame, client_id: str, required: bool = False
) -> DataFrame:
    """Return a client's current transactions. If there are none, warn, or raise when `required`."""
    client_df = build_current_transactions(live_df).where(
        F.col("id_cliente") == client_id
    )
    if client_df.isEmpty():
        not_found = ClientNotFound(f"client {client_id!r} has no current transactions")
        if required:
            raise not_found
        warnings.warn(not_found, stacklevel=2)
    return client_df


def sort_chronologically(live_df: DataFrame) -> DataFrame:
    """Sort and number the current transactions by business date, nulls last."""
    df = live_df.select("version_id", "transaction_id", *BUSINESS_COLUMNS)
    order_by = [*nulls_last("movement_date"), "transaction_id", "version_id"]
    return with_row_number(df, [], order_by, "position").select("position", *df.columns)


def answer_page_requests(requests_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last version id of each requested page.

    Row numbers are computed once and each request looks up two of them, so the cost does not
    depend on the page offset or size.
    """
    bounds = F.when(
        F.col("row_count") > 0, F.array(F.col("skipped") + 1, _last_position())
    )
    pages_df = _resolve_page_bounds(requests_df, live_df).withColumn(
        "position", F.explode_outer(bounds)
    )
    numbered_df = with_row_number(
        live_df.select(*CLIENT_ORDER), [], CLIENT_ORDER, "position"
    )
    return (
        pages_df.join(numbered_df.select("position", "version_id"), "position", "left")
        .groupBy("request_id", "accepted", "row_count")
        .agg(
            F.min_by("version_id", "position").alias("first_version_id"),
            F.max_by("version_id", "position").alias("last_version_id"),
        )
    )


def answer_requests(
    requests_df: DataFrame, current_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return the response status, row count and total amount for each request.

    Requests are never joined to all their result rows. Client totals are pre-aggregated, and a
    page's total is the difference between the running totals at its bounds.
    """
    endpoint = F.col("endpoint")
    amount = F.zeroifnull("amount").cast(AMOUNT_TYPE)
    running_totals_df = with_running_totals(
        current_df.select(*CLIENT_ORDER, "amount"),
        [],
        CLIENT_ORDER,
        {"position": F.lit(1), "so_far": amount},
    )
    bounds = F.when(F.col("row_count") > 0, F.array("skipped", _last_position()))
    negated_offset_total = F.when(
        F.col("position") == F.col("skipped"), -F.col("so_far")
    )
    page_responses_df = (
        _resolve_page_bounds(requests_df, current_df)
        .withColumn("position", F.explode_outer(bounds))
        .join(running_totals_df.select("position", "so_far"), "position", "left")
        .withColumn("status", F.when(F.col("accepted"), OK).otherwise(REJECTED))
        .groupBy("request_id", "endpoint", "status", "row_count")
        .agg(
            total(negated_offset_total.otherwise(F.col("so_far"))).alias("total_amount")
        )
    )

    by_client = current_df.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente")
    by_client = by_client.agg(F.count("*").alias("rows"), total(amount).alias("amount"))
    client_responses_df = lookup_join(
        requests_df.where(endpoint == CLIENT_ENDPOINT), by_client, ["id_cliente"]
    ).select(
        "request_id",
        "endpoint",
        F.when(F.isnull("rows"), NOT_FOUND).otherwise(OK),
        F.zeroifnull("rows"),
        F.zeroifnull("amount").cast(TOTAL_TYPE),
    )
    other_responses_df = requests_df.where(
        ~endpoint.isin(PAGE_ENDPOINT, CLIENT_ENDPOINT)
    ).select(
        "request_id",
        "endpoint",
        F.when(endpoint == LEDGER_ENDPOINT, OK).otherwise(NOT_FOUND),
        F.when(endpoint == LEDGER_ENDPOINT, ledger_df.count()).otherwise(0),
        F.lit(0),
    )
    return page_responses_df.union(client_responses_df).union(other_responses_df)


def answer_client_lookups(requests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the transaction count and total for each client lookup, as of its request time.

    Joining requests to versions would fan out each request for a large client to all its versions.
    Instead, versions become signed deltas in a per-client running total. Each request reads that
    total after any changes with the same timestamp have been applied.
    """
    deltas_df = to_validity_deltas(history_df).select(
        "id_cliente",
        "at",
        F.lit(False).alias("is_call"),
        F.col("version_id").alias("entry_id"),
        F.col("step").alias("count_change"),
        signed_delta(F.zeroifnull("amount").cast(AMOUNT_TYPE)).alias("amount_change"),
    )
    client_requests_df = requests_df.where(F.col("endpoint") == CLIENT_ENDPOINT).select(
        "id_cliente",
        F.col("requested_at").alias("at"),
        F.lit(True).alias("is_call"),
        F.col("request_id").alias("entry_id"),
        F.lit(0).alias("count_change"),
        F.lit(0).cast(AMOUNT_TYPE).alias("amount_change"),
    )
    timeline_df = with_running_totals(
        deltas_df.unionByName(client_requests_df),
        ["id_cliente"],
        ["at", "is_call", "entry_id"],
        {
            "transaction_count": F.col("count_change"),
            "total_amount": F.col("amount_change"),
        },
    )
    return timeline_df.where("is_call").select(
        F.col("entry_id").alias("request_id"),
        "id_cliente",
        F.col("at").alias("requested_at"),
        (F.col("transaction_count") > 0).alias("found"),
        "transaction_count",
        F.col("total_amount").cast(TOTAL_TYPE),
    )


def _resolve_page_bounds(requests_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return each page request's `accepted` flag, offset (`skipped`) and `row_count`."""
    limit = F.coalesce("page_limit", F.lit(DEFAULT_PAGE_SIZE))
    offset = F.zeroifnull("page_offset")
    is_valid = (limit >= 0) & (offset >= 0)
    page_size = F.greatest(F.least(limit, live_df.count() - offset), F.lit(0))
    return requests_df.where(F.col("endpoint") == PAGE_ENDPOINT).select(
        "request_id",
        "endpoint",
        is_valid.alias("accepted"),
        offset.alias("skipped"),
        F.when(is_valid, page_size).otherwise(0).alias("row_count"),
    )


def _last_position() -> Column:
    return F.col("skipped") + F.col("row_count")
