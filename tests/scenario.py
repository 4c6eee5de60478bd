"""Three small synthetic cuts (source snapshots) that together cover every change type.

The first transaction changes only in formatting. The second is corrected and then reverted. The
third is deleted and reinserted. The fourth arrives twice and is then deleted. Others are missing an
amount, a date, a recognized type or a client.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cutbook.plans.cuts import Cut
from cutbook.schemas import CUT_COLUMNS, RAW_SCHEMA
from tests.support import table

FIRST = "cut_20240130.parquet"
SECOND = "cut_20240131.parquet"
THIRD = "cut_20240201.parquet"
FILES = {
    FIRST: [
        ("C1", "2024-03-01", "CDT", "100", "Aporte", "Renta Fija", "entrada", "Acme"),
        ("C1", "2024-03-01", "CDT", "40.00", "Retiro", "Renta Fija", "salida", "Acme"),
        ("C2", "2024-03-02", "FIC", "10", None, "Mixto", "in", None),
        ("C2", "2024-03-03", "FIC", "7", "first", "Mixto", "out", None),
        ("C2", "03/03/2024", "FIC", "0", "second", "Mixto", "salida", None),
        (" ", "2024-03-03", "FIC", "1", None, "Mixto", "in", None),
    ],
    SECOND: [
        (" C1 ", "01/03/2024", "CDT", "100.00", "Aporte", "RENTA  FIJA", "IN", "ACME"),
        ("C1", "2024-03-01", "CDT", "45.5", "Retiro", "Renta Fija", "salida", "Acme"),
        ("C3", "2024-03-04", "FIC", "N/A", None, None, "entrada", None),
        ("C1", "unknown", "CDT", "5.01", None, "Renta Fija", "entrada", None),
    ],
    THIRD: [
        ("C1", "2024-03-01", "CDT", "100", "Aporte", "Renta Fija", "entrada", "Acme"),
        ("C1", "2024-03-01", "CDT", "40", "Retiro", "Renta Fija", "salida", "Acme"),
        ("C2", "2024-03-02", "FIC", "10", None, "Mixto", "in", None),
        ("C3", "2024-03-04", "FIC", "N/A", None, None, "entrada", None),
        ("C1", "unknown", "CDT", "5.01", None, "Renta Fija", "entrada", None),
        ("C3", "2024-03-01", "CDT", "9", None, "Mixto", "otro", None),
    ],
}
CUTS = [
    Cut(datetime(2024, 1, 31, 2, tzinfo=UTC), "batch-1", FIRST),
    Cut(datetime(2024, 2, 1, 2, tzinfo=UTC), "batch-2", SECOND),
    Cut(datetime(2024, 2, 2, 2, tzinfo=UTC), "batch-3", THIRD),
]
# Expected event counts per cut and change type, calculated by hand.
EVENT_COUNTS = [
    (FIRST, "new", 4),
    (SECOND, "corrected", 1),
    (SECOND, "deleted", 2),
    (SECOND, "new", 2),
    (THIRD, "corrected", 1),
    (THIRD, "new", 2),
]


def write_cut_file(
    landing_dir: Path, filename: str, rows: Sequence[tuple] | None = None
) -> None:
    """Write a cut file to the landing directory. Rows default to `FILES[filename]`."""
    landing_dir.mkdir(exist_ok=True)
    rows = FILES[filename] if rows is None else rows
    transactions = [dict(zip(CUT_COLUMNS, row, strict=True)) for row in rows]
    schema = pa.schema([(column, pa.string()) for column in CUT_COLUMNS])
    pq.write_table(pa.Table.from_pylist(transactions, schema), landing_dir / filename)


def make_raw_df(spark: SparkSession, cuts: Sequence[Cut] = CUTS) -> DataFrame:
    """Build the raw-layer DataFrame that results from loading the given cuts."""
    rows = [
        (index, *row, cut.filename, cut.batch_id, cut.at)
        for cut in cuts
        for index, row in enumerate(FILES[cut.filename])
    ]
    return table(spark, rows, RAW_SCHEMA)
