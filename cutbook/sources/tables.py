"""Read the input tables of the named queries from one data directory.

The directory is either a warehouse or an export that stores each table as NAME.parquet alongside
the snapshot files. Schemas are declared explicitly to avoid schema inference jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cutbook.functions.instants import is_open
from cutbook.schemas import (
    CURRENT_MART,
    HISTORY_SCHEMA,
    LEDGER_SCHEMA,
    RAW_SCHEMA,
    REQUEST_SCHEMA,
)
from cutbook.scratch import new_scratch_path
from cutbook.sources.files import Location
from cutbook.sources.footers import read_footer_columns
from cutbook.sources.landing import Landing
from cutbook.sources.warehouse import Warehouse

RAW = "raw_transactions"
LEDGER = "processed_files"
HISTORY = "snapshot_transactions"
REQUESTS = "api_requests"
CUT_FILES = "cut_*.parquet"

_OPTIONAL_COLUMNS = ("row_count",)


def export_path(export_dir: str, table: str) -> str:
    """Return the path of a table within an export."""
    return f"{export_dir}/{table}.parquet"


def landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> Landing:
    """Return a Landing for `landing_dir` if given, otherwise for the export's snapshot files."""
    return (
        Landing(spark, landing_dir)
        if landing_dir
        else Landing(spark, data_dir, CUT_FILES)
    )


def raw(spark: SparkSession, data_dir: str, with_unfinished: bool = False) -> DataFrame:
    """Read the raw rows of all loads. A warehouse excludes unfinished loads by default."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.raw.read() if with_unfinished else warehouse.loaded_rows()
    return _read_export(spark, data_dir, RAW, RAW_SCHEMA)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger, which has one row per completed load."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.ledger.read()
    return _read_export(spark, data_dir, LEDGER, LEDGER_SCHEMA)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full version history of all transactions."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.history.read()
    return _read_export(spark, data_dir, HISTORY, HISTORY_SCHEMA)


def read_history_with_deletion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history, including `is_deleted` in its stored type if an export has that column."""
    if Warehouse(spark, data_dir).exists():
        return history(spark, data_dir)
    deletion_flag = read_footer_columns(
        Location(spark, export_path(data_dir, HISTORY))
    ).get("is_deleted")
    extra_ddl = (
        f", is_deleted {deletion_flag.read_as.simpleString()}" if deletion_flag else ""
    )
    return _read_export(spark, data_dir, HISTORY, HISTORY_SCHEMA + extra_ddl)


def read_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the open (current) versions from the history."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists():
        return warehouse.history.open_versions()
    return _read_export(spark, data_dir, HISTORY, HISTORY_SCHEMA).where(is_open())


def read_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published current mart for lookups, falling back to the open versions."""
    mart = Warehouse(spark, data_dir).mart(CURRENT_MART)
    return mart.read() if mart.folders() else read_open_versions(spark, data_dir)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup service's request log."""
    return _read_export(spark, data_dir, REQUESTS, REQUEST_SCHEMA)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.create()
    return warehouse


def create_warehouse_from_export(spark: SparkSession, export_dir: str) -> Warehouse:
    """Create a warehouse in scratch space, initialized from an export's ledger and history."""
    warehouse = create_empty_warehouse(spark)
    bootstrap_from_export(warehouse, export_dir)
    return warehouse


def bootstrap_from_export(warehouse: Warehouse, export_dir: str) -> None:
    """Initialize a new warehouse from an export's history and ledger without copying them."""
    warehouse.history.adopt(export_path(export_dir, HISTORY))
    warehouse.ledger.adopt(export_path(export_dir, LEDGER))


def find_missing_columns(spark: SparkSession, export_dir: str) -> list[str]:
    """List an export's missing required columns as TABLE.COLUMN. These would be read as null."""
    expected_schemas = {RAW: RAW_SCHEMA, LEDGER: LEDGER_SCHEMA, HISTORY: HISTORY_SCHEMA}
    missing_columns = []
    for table, schema in expected_schemas.items():
        actual_columns = spark.read.parquet(
            Location(spark, export_path(export_dir, table)).literal
        ).columns
        required_columns = [
            name
            for name in StructType.fromDDL(schema).names
            if name not in _OPTIONAL_COLUMNS
        ]
        missing_columns += [
            f"{table}.{name}" for name in required_columns if name not in actual_columns
        ]
    return missing_columns


def _read_export(
    spark: SparkSession, export_dir: str, table: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        Location(spark, export_path(export_dir, table)).literal
    )
