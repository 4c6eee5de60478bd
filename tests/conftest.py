"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cutbook.session import local_session
from tests.awkward import write_edge_case_export
from tests.support import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """An export with realistic data quality issues."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root) -> str:
    """An export large enough for sketches to become approximate and for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The sample with extra nulls, duplicate rows and duplicate keys. Skips if unavailable."""
    if not (data_root / "odd").is_dir():
        pytest.skip("the data folder has no export named odd")
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, sample) -> str:
    """An edge-case export with frequent ties, nulls and ambiguous hashes."""
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"), sample)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, sample) -> str:
    """An export whose tables and cut files have no rows."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def lopsided(tmp_path_factory, sample) -> str:
    """An edge-case export whose history is heavily skewed toward one transaction."""
    return write_edge_case_export(
        tmp_path_factory.mktemp("lopsided"), sample, seed=8, hot=True
    )
