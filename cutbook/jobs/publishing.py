"""Publish staging and the marts as views and tables that can be queried with SQL."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutbook.plans import marts, pivots
from cutbook.plans.clients import monthly_balances
from cutbook.plans.events import label_by_client, label_by_transaction
from cutbook.plans.lookups import sort_chronologically
from cutbook.plans.staging import stage
from cutbook.schemas import (
    CHANGE_SUMMARY_MART,
    CURRENT_MART,
    EVENT_COLUMNS,
    LABELLED_HISTORY_MART,
    PRODUCT_SUMMARY_MART,
    STAGED_COLUMNS,
)
from cutbook.sources.tables import HISTORY, LEDGER, RAW
from cutbook.sources.warehouse import Warehouse

STAGING_VIEW = "stg_transactions"
NAMESPACE = "marts"
# Marts that are published only on demand.
CLIENT_HISTORY = "history_by_client"
FUND_PIVOT = "fund_pivot"
MONTHLY_BALANCES = "monthly_balances"

# Maps each mart to the column holding its per-row transaction or event count, if any.
MARTS = {
    CURRENT_MART: None,
    LABELLED_HISTORY_MART: None,
    PRODUCT_SUMMARY_MART: "transaction_count",
    CHANGE_SUMMARY_MART: "event_count",
}

# Takes a mart name and the DataFrame to write; returns the DataFrame with an observation attached.
Observer = Callable[[str, DataFrame], DataFrame]


def publish_staging(raw_df: DataFrame) -> DataFrame:
    """Register the staging temp view over the raw data and return the staged DataFrame."""
    staged_df = stage(raw_df).select(*STAGED_COLUMNS)
    staged_df.createOrReplaceTempView(STAGING_VIEW)
    return staged_df


def publish_marts(
    warehouse: Warehouse, namespace: str = NAMESPACE, observer: Observer | None = None
) -> None:
    """Rebuild the four marts from the stored history, replacing each one atomically.

    The current-state and history marts are independent, so their jobs are submitted
    concurrently. If given, `observer` is applied to the current and labelled history marts.
    """
    builders = (_build_current_marts, _build_history_marts)
    # Wrap each separately: a shared wrapper shares local properties, so Spark mixes up the queries.
    targets = [
        inheritable_thread_target(warehouse.spark)(builder) for builder in builders
    ]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(target, warehouse, observer) for target in targets]
    for future in futures:
        future.result()
    register_marts(warehouse, namespace)


def register_marts(warehouse: Warehouse, namespace: str = NAMESPACE) -> None:
    """Register the latest location of each mart in the catalog, skipping unpublished marts."""
    spark = warehouse.spark
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": namespace, "path": warehouse.marts.uri()},
    )
    for mart in MARTS:
        stored_table = warehouse.mart(mart)
        table_name = f"{namespace}.{mart}"
        if not stored_table.folders():
            continue
        (folder,) = stored_table.folders()
        if spark.catalog.tableExists(table_name):
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path",
                {"name": table_name, "path": folder.uri()},
            )
        else:
            spark.catalog.createTable(
                table_name, folder.uri(), "parquet", stored_table.read().schema
            )


def register_layers(warehouse: Warehouse, namespace: str = NAMESPACE) -> None:
    """Register every warehouse layer as a view or table in the current session."""
    raw_df = warehouse.loaded_rows()
    views = {
        RAW: raw_df,
        LEDGER: warehouse.ledger.read(),
        HISTORY: warehouse.history.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    publish_staging(raw_df)
    register_marts(warehouse, namespace)


def compute_control_totals(
    spark: SparkSession, namespace: str = NAMESPACE
) -> DataFrame:
    """Return each mart's row count and control total. A summary's total must match its source's."""
    totals_dfs = [
        spark.table(f"{namespace}.{mart}").agg(
            F.lit(mart).alias("mart"),
            F.count("*").alias("row_count"),
            (F.zeroifnull(F.sum(count_column)) if count_column else F.count("*")).alias(
                "control_total"
            ),
        )
        for mart, count_column in MARTS.items()
    ]
    return reduce(DataFrame.unionByName, totals_dfs)


def export_by_date(current_df: DataFrame, path: str) -> DataFrame:
    """Export current transactions to a new folder, with filename order matching date order."""
    sorted_df = sort_chronologically(current_df)
    sorted_df.write.parquet(path)
    return current_df.sparkSession.read.schema(sorted_df.schema).parquet(path)


def publish_current(
    warehouse: Warehouse, observer: Observer | None = None
) -> DataFrame:
    """Rebuild only the current mart and return the published DataFrame."""
    current_df = marts.build_current_transactions(
        warehouse.history.open_versions(), "_source_file"
    )
    # Sort by client so that lookups can use Parquet statistics to skip most of each file.
    return _publish(
        warehouse, CURRENT_MART, current_df.sortWithinPartitions("id_cliente"), observer
    )


def publish_client_history(warehouse: Warehouse, history_df: DataFrame) -> DataFrame:
    """Label the history by client and publish it. The input's deletion flag is optional."""
    labelled_df = label_by_client(history_df).select("version_id", *EVENT_COLUMNS)
    return _publish(warehouse, CLIENT_HISTORY, labelled_df)


def publish_balances(warehouse: Warehouse, end_month: date) -> DataFrame:
    """Publish each client's monthly balances through the month containing `end_month`."""
    balances_df = monthly_balances(warehouse.history.open_versions(), end_month)
    return _publish(warehouse, MONTHLY_BALANCES, balances_df)


def publish_fund_pivot(warehouse: Warehouse) -> None:
    """Publish the product summary and a pivot of it with one column per exact fund value.

    The mapping between columns and funds is committed with the table under metadata key `legend`.
    """
    summary_df = marts.build_ranked_product_summary(warehouse.history.open_versions())
    summary_df = _publish(warehouse, PRODUCT_SUMMARY_MART, summary_df)
    column_map = pivots.build_pivot_column_map(
        pivots.collect_distinct_funds(summary_df)
    )
    pivot_df = pivots.pivot(summary_df, column_map).drop(pivots.OTHER_FUND)
    warehouse.mart(FUND_PIVOT).replace(pivot_df, {"legend": column_map})


def read_fund_pivot_cells(warehouse: Warehouse) -> DataFrame:
    """Unpivot the published fund pivot, returning each cell with its exact fund and column name."""
    pivot_table = warehouse.mart(FUND_PIVOT)
    return pivots.unpivot_funds(pivot_table.read(), pivot_table.notes()["legend"])


def _publish(
    warehouse: Warehouse, name: str, df: DataFrame, observer: Observer | None = None
) -> DataFrame:
    mart = warehouse.mart(name)
    mart.replace(observer(name, df) if observer else df)
    return mart.read()


def _build_current_marts(warehouse: Warehouse, observer: Observer | None) -> None:
    current_df = publish_current(warehouse, observer)
    _publish(
        warehouse, PRODUCT_SUMMARY_MART, marts.build_ranked_product_summary(current_df)
    )


def _build_history_marts(warehouse: Warehouse, observer: Observer | None) -> None:
    history = warehouse.history
    ledger = warehouse.ledger
    labelled_df = label_by_transaction(
        history.read(), ledger.read(), history.most_versions()
    )
    labelled_df = _publish(warehouse, LABELLED_HISTORY_MART, labelled_df, observer)
    _publish(warehouse, CHANGE_SUMMARY_MART, marts.build_change_summary(labelled_df))
