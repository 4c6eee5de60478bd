"""Test stored tables, scratch space and the landing directory."""

from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cutbook import listings
from cutbook.plans.conforming import conform_to_raw_schema, union_cuts
from cutbook.plans.profiling import detect_schema_drift
from cutbook.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
)
from cutbook.sources.footers import UnreadableFile
from cutbook.sources.landing import Landing
from cutbook.sources.stored import ConcurrentWrite, StoredTable
from tests.scenario import write_cut_file
from tests.support import Stopped, failing_commits, collect_dicts, table, collect_tuples


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a [table] with {odd} name*"), "id bigint")


def reopened(stored: StoredTable) -> StoredTable:
    """Reopen the table from storage, as another process would."""
    return StoredTable(stored.spark, stored.location.path, "id bigint")


def ids(df) -> list[int]:
    return sorted(row_id for (row_id,) in collect_tuples(df))


def test_table_can_be_overwritten_by_query_on_itself(spark, stored):
    assert ids(stored.read()) == []
    stored.append(spark.range(2))
    snapshot_df = stored.read()
    stored.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    stored.append(spark.range(1))
    assert (ids(snapshot_df), ids(stored.read())) == ([0, 1], [0, 10, 11])
    assert len(stored.unused_folders()) == 1


def test_failed_write_leaves_data_and_metadata_unchanged(spark, stored):
    stored.replace(spark.range(3), {"step": 1})
    failing_df = spark.range(9).where(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        stored.replace(failing_df, {"step": 2})
    with failing_commits(lambda path: True), pytest.raises(Stopped):
        stored.replace(spark.range(5), {"step": 3})
    for handle in (stored, reopened(stored)):
        assert (ids(handle.read()), handle.notes()) == ([0, 1, 2], {"step": 1})


def test_concurrent_write_from_stale_snapshot_is_rejected(spark, stored):
    concurrent_writer = reopened(stored)
    snapshot_df = concurrent_writer.read()
    stored.append(spark.range(2))
    with pytest.raises(ConcurrentWrite):
        concurrent_writer.replace(snapshot_df.union(spark.range(5)))
    assert ids(reopened(stored).read()) == [0, 1]


def test_write_overwrites_only_specified_partitions(spark, stored):
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    stored.write(spark.range(4), parity)
    stored.write(spark.range(10, 12), parity, replacing=["odd"])
    assert (ids(stored.read(["even"])), ids(stored.read(["odd"]))) == ([0, 2, 10], [11])


def test_reopened_table_reads_latest_commit(stored):
    for commit_number in range(20):
        stored.annotate({"number": commit_number})
        assert reopened(stored).notes() == {"number": commit_number}


def test_external_data_is_read_in_place_and_never_modified(spark, stored, tmp_path):
    source_path = tmp_path / "source.parquet"
    pq.write_table(pa.table({"id": [7]}), source_path)
    original_bytes = source_path.read_bytes()
    stored.adopt(str(source_path))
    assert ids(stored.read()) == [7]
    stored.replace(spark.range(1))
    stored.adopt(str(source_path))
    assert (ids(stored.read()), source_path.read_bytes(), stored.unused_folders()) == (
        [0],
        original_bytes,
        [],
    )


def test_adopt_rejects_missing_path(stored, tmp_path):
    with pytest.raises(FileNotFoundError):
        stored.adopt(str(tmp_path / "mistyped.parquet"))
    assert ids(reopened(stored).read()) == []


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert ids(materialize(spark.range(3))) == [0, 1, 2]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session)


def test_collect_listing_enforces_row_limit(spark, monkeypatch):
    monkeypatch.setattr(listings, "MAX_LISTING_ROWS", 5)
    assert len(listings.collect_listing(spark.range(5))) == 5
    with pytest.raises(ValueError, match="over 5 rows"):
        listings.collect_listing(spark.range(6))


def test_landing_lists_visible_parquet_files_in_order(spark, tmp_path):
    for name in ("d2.parquet", "d10.parquet", "d1.parquet", "_d3.parquet", "d4.csv"):
        write_cut_file(tmp_path, name, [])
    write_cut_file(tmp_path / "older", "d0.parquet", [])
    landing = Landing(spark, str(tmp_path))
    assert landing.names() == ["d1.parquet", "d10.parquet", "d2.parquet"]
    ledger_df = table(spark, [("d10.parquet",), ("D1.parquet",)], "filename string")
    assert landing.pending(ledger_df) == ["d1.parquet", "d2.parquet"]

    natural_sort_landing = Landing(
        spark, str(tmp_path), sort_key=lambda name: (len(name), name)
    )
    assert natural_sort_landing.names() == ["d1.parquet", "d2.parquet", "d10.parquet"]


def test_unions_files_with_different_schemas(spark, tmp_path):
    pq.write_table(
        pa.table({"a.b": [1], "amount": [1e7], "fund": ["x"]}), tmp_path / "1.parquet"
    )
    pq.write_table(
        pa.table({"Amount": ["5"], "id_cliente": [42]}), tmp_path / "2.parquet"
    )
    rows = collect_dicts(union_cuts(spark, Landing(spark, str(tmp_path)).read_each()))
    assert [{name: value for name, value in row.items() if value} for row in rows] == [
        {"amount": "10000000", "fund": "x", "_source_file": "1.parquet"},
        {"id_cliente": "42", "_source_file": "2.parquet"},
    ]


def test_extra_column_can_shadow_spark_metadata_column(spark, tmp_path):
    pq.write_table(
        pa.table({"_metadata": ["x"], "id_cliente": ["C1"]}), tmp_path / "1.parquet"
    )
    df = conform_to_raw_schema(Landing(spark, str(tmp_path)).read("1.parquet"))
    assert collect_tuples(df.select("_row_index", "id_cliente")) == [(0, "C1")]


@pytest.mark.parametrize("zone", [None, "UTC"])
def test_nanosecond_timestamps_are_distinguished_from_integers(spark, tmp_path, zone):
    timestamps = pa.array(
        [1_709_335_801_000_005_999, -1, None], pa.timestamp("ns", zone)
    )
    arrow_table = pa.table(
        {"date": timestamps, "amount": [1, 2, 3], "exported_at": timestamps}
    )
    pq.write_table(arrow_table, tmp_path / "from pandas.parquet")
    df = conform_to_raw_schema(
        Landing(spark, str(tmp_path)).read("from pandas.parquet")
    )
    assert collect_tuples(df.select("_row_index", "date", "amount")) == [
        (0, "2024-03-01 23:30:01.000005", "1"),
        (1, "1969-12-31 23:59:59.999999", "2"),
        (2, None, "3"),
    ]


def test_schema_drift_reports_kind_and_non_null_count_for_each_type(spark, tmp_path):
    arrays_by_kind = {
        "text": [
            pa.array(["a", None]).dictionary_encode(),
            pa.array(["a", None], pa.large_string()),
        ],
        "number": [
            *(
                pa.array([1, None], dtype)
                for dtype in ("int8", "uint16", "uint32", "uint64")
            ),
            pa.array([1.5, None]).cast(pa.float16()),
            pa.array([Decimal(1), None], pa.decimal256(50, 2)),
        ],
        "timestamp": [pa.array([1, None], pa.timestamp(unit)) for unit in ("s", "ns")],
        "other": [
            pa.array([1, None], pa.time32("ms")),
            pa.array([b"0123456789abcdef", None], pa.uuid()),
            pa.array([[], None], pa.list_(pa.time64("ns"))),
            pa.array(
                [[("k", {"t": 1})], None],
                pa.map_("string", pa.struct({"t": "time64[us]"})),
            ),
        ],
    }
    columns = {
        f"{kind}.{i}": array
        for kind, arrays in arrays_by_kind.items()
        for i, array in enumerate(arrays)
    }
    pq.write_table(pa.table(columns), tmp_path / "1.parquet")
    landing = Landing(spark, str(tmp_path))
    extra_columns_df = detect_schema_drift(spark, landing.files()).where(
        "status = 'extra'"
    )
    actual = collect_tuples(
        extra_columns_df.select("column_name", "kind", "filled_count")
    )
    assert actual == [(name, name.split(".")[0], 1) for name in columns]
    assert conform_to_raw_schema(landing.read("1.parquet")).count() == 2


def test_rejects_business_column_with_unsupported_type(spark, tmp_path):
    pq.write_table(
        pa.table({"date": pa.array([1], pa.time64("us"))}), tmp_path / "1.parquet"
    )
    with pytest.raises(UnreadableFile, match="date in"):
        Landing(spark, str(tmp_path)).read("1.parquet")


def test_column_matching_is_case_sensitive(spark, tmp_path):
    pq.write_table(
        pa.table({"amount": ["1"], "fund": pa.nulls(1)}), tmp_path / "1.parquet"
    )
    pq.write_table(
        pa.table({"Amount": ["no"], "amount": ["2"]}), tmp_path / "2.parquet"
    )
    df = union_cuts(spark, Landing(spark, str(tmp_path)).read_each())
    assert collect_tuples(df.select("amount", "fund")) == [("1", None), ("2", None)]


def test_row_index_preserves_order_across_part_files(spark, tmp_path):
    cut_dir = tmp_path / "large.parquet"
    cut_dir.mkdir()
    for part, clients in enumerate([["a", "b"], ["c", "d", "e"], ["f"]]):
        pq.write_table(
            pa.table({"id_cliente": clients}), cut_dir / f"part {part}.parquet"
        )
    rows = collect_tuples(
        conform_to_raw_schema(Landing(spark, str(tmp_path)).read(cut_dir.name))
    )
    assert "".join(row[1] for row in sorted(rows)) == "abcdef"
    assert len({row[0] for row in rows}) == 6
