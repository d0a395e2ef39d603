"""Tests for table reads and writes, partition replacement and scratch storage."""

from types import SimpleNamespace

import pytest

from cartlens.session import session_settings
from cartlens.sources import partitions
from cartlens.sources.partitions import PartitionedTable
from cartlens.sources.scratch import new_scratch_path, snapshot
from cartlens.sources.tables import (
    MissingTableError,
    materialize,
    read_raw_table,
    read_table,
    write_table,
)
from tests.support import day, collect_sorted_rows

JANUARY = day("2018-01-31")
FEBRUARY = day("2018-02-28")
MARCH = day("2018-03-31")


def make_monthly_df(spark, *rows):
    return spark.createDataFrame(list(rows), "month date, text string")


@pytest.mark.parametrize("format", ["parquet", "orc", "json"])
def test_write_overwrites_entire_table_even_in_dynamic_overwrite_mode(
    spark, tmp_path, format
):
    path = f"{tmp_path}/table"
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_table(make_monthly_df(spark, (JANUARY, "old")), path, format, ["month"])
        written_df = write_table(
            make_monthly_df(spark, (MARCH, "né"), (None, "")), path, format, ["month"]
        )
    assert collect_sorted_rows(written_df) == [(None, ""), (MARCH, "né")]
    assert collect_sorted_rows(
        read_table(spark, path, format), "month", "text"
    ) == collect_sorted_rows(written_df)


@pytest.mark.parametrize("kind", ["view", "cached_view", "table"])
def test_materialize_registers_result_in_catalog(spark, kind):
    name = f"published_{kind}"
    with pytest.raises(MissingTableError):
        read_table(spark, name)
    materialize(spark.range(5), name, kind)
    materialize(spark.range(2), name, kind)
    assert collect_sorted_rows(read_table(spark, name)) == [(0,), (1,)]
    assert spark.catalog.isCached(name) == (kind == "cached_view")
    assert spark.catalog.getTable(name).isTemporary == (kind != "table")


def test_raw_table_missing_schema_columns_is_rejected(spark, tmp_path):
    spark.createDataFrame([("s",)], ["seller_id"]).write.parquet(
        f"{tmp_path}/sellers.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns seller_zip_code_prefix"):
        read_raw_table(spark, str(tmp_path), "sellers")


def test_only_specified_partitions_are_replaced_or_emptied(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", "month")
    table.create(
        make_monthly_df(spark, (JANUARY, "stays"), (FEBRUARY, "goes"), (None, "goes"))
    )
    january_files = set(tmp_path.glob(f"table/month={JANUARY}/*"))
    table.replace({FEBRUARY, MARCH, None}, make_monthly_df(spark, (MARCH, "new")))
    assert collect_sorted_rows(table.read()) == [(JANUARY, "stays"), (MARCH, "new")]
    assert collect_sorted_rows(
        spark.read.parquet(table.path), "month", "text"
    ) == collect_sorted_rows(table.read())
    assert set(tmp_path.glob(f"table/month={JANUARY}/*")) == january_files


def test_interrupted_partition_replacement_completes_on_next_access(
    spark, tmp_path, stop_at
):
    table = PartitionedTable(spark, f"{tmp_path}/table", "month")
    table.create(make_monthly_df(spark, (JANUARY, "moves"), (FEBRUARY, "stays")))
    replacement_df = table.read().selectExpr(f"DATE '{FEBRUARY}' AS month", "text")
    with stop_at(partitions, "write_table", call=2):
        table.replace({JANUARY, FEBRUARY}, replacement_df)
    assert spark.read.parquet(table.path).count() == 3
    assert collect_sorted_rows(table.read()) == [
        (FEBRUARY, "moves"),
        (FEBRUARY, "stays"),
    ]


def test_snapshots_are_written_to_shared_checkpoint_dir(spark):
    snapshot_df = snapshot(spark.range(3))
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in snapshot_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )
