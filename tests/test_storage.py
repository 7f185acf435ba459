"""Tests for table storage and the scratch directory."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, call

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from ordermill.sources import object_store, paths, scratch
from ordermill.sources.table import Layout
from tests.support import (
    data_files,
    december,
    object_names,
    settings,
    make_silver_df,
    table,
    collect_sorted,
    upload,
)

STOCK_LAYOUT = Layout(
    "stock", {"day": "date", "item": "string", "units": "bigint"}, "day"
)


def create_stock_df(spark, *rows: tuple):
    return table(
        spark,
        "day date, item string, units bigint",
        [(december(day), *rest) for day, *rest in rows],
    )


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.table(STOCK_LAYOUT).read()
    assert (df.count(), dict(df.dtypes)) == (0, STOCK_LAYOUT.schema)


def test_merge_upserts_and_deletes_only_in_affected_partitions(spark, warehouse):
    stock_table = warehouse.table(STOCK_LAYOUT)
    stock_table.append(
        create_stock_df(
            spark, (1, None, 1), (1, "kept", 2), (2, "last", 3), (3, "untouched", 4)
        )
    )
    untouched_files = data_files(f"{stock_table.path}/day=2026-12-03")
    stock_table.merge(
        create_stock_df(spark, (1, None, 9), (2, "last", 0), (4, "new", 5)),
        ["day", "item"],
        delete_when="units = 0",
    )
    assert collect_sorted(stock_table.read(), "item", "units") == [
        (None, 9),
        ("kept", 2),
        ("new", 5),
        ("untouched", 4),
    ]
    assert data_files(f"{stock_table.path}/day=2026-12-03") == untouched_files


def test_overwrite_is_atomic(spark, warehouse):
    stock_table = warehouse.table(STOCK_LAYOUT)
    stock_table.overwrite(create_stock_df(spark, (1, "old", 1), (2, "old", 2)))
    with pytest.raises(PySparkException):
        stock_table.overwrite(
            stock_table.read().withColumn("units", F.raise_error("lost").cast("bigint"))
        )
    assert collect_sorted(stock_table.read(), "item") == [("old",), ("old",)]
    stock_table.overwrite(create_stock_df(spark, (2, "new", 3), (3, "new", 4)))
    assert collect_sorted(stock_table.read(), "item", "units") == [
        ("new", 3),
        ("new", 4),
    ]


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(ValueError, match="outside"):
        warehouse.table(STOCK_LAYOUT).replace_partitions(
            create_stock_df(spark, (2, "stray", 1)), [december(1)]
        )


def test_locator_lookup_includes_rows_written_without_locator(spark, warehouse):
    warehouse.table(STOCK_LAYOUT).append(
        create_stock_df(spark, (1, "tea", 1), (2, "jam", 2))
    )
    indexed_table = warehouse.table(replace(STOCK_LAYOUT, locator="item"))
    indexed_table.append(create_stock_df(spark, (3, "tea", 3)))
    assert collect_sorted(
        indexed_table.read_located(lambda index_df: index_df.filter("item = 'tea'")),
        "units",
    ) == [(1,), (3,)]


def test_local_move_renames_without_copying_and_is_idempotent(landing):
    upload(landing, {"incoming/a.csv": "a"})
    landing_dir = Path(landing.root.removeprefix("file:"))
    listed_objects = landing.objects()
    original_inode = (landing_dir / "incoming/a.csv").stat().st_ino
    for _ in range(2):
        landing.move(listed_objects, F.lit("archive/a.csv"))
        assert object_names(landing) == ["archive/a.csv"]
        assert (landing_dir / "archive/a.csv").stat().st_ino == original_inode


def test_put_creates_each_directory_once(tmp_path, monkeypatch):
    mock_fs = Mock(wraps=fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()))
    monkeypatch.setattr(object_store, "_open", lambda root: mock_fs)
    objects = [
        (f"{parent}/{n}.csv", b"a")
        for n in range(5)
        for parent in ("incoming", "incoming/eu")
    ]
    object_store.put(tmp_path.as_uri(), objects)
    assert mock_fs.create_dir.call_args_list == [call("incoming"), call("incoming/eu")]
    assert len(list(tmp_path.rglob("*.csv"))) == 10


def test_materialize_iteration_deletes_only_previous_iteration_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    first_df = scratch.materialize_iteration(
        source_df, source_df.selectExpr("id + 1 AS id")
    )
    first_files = first_df.inputFiles()
    second_df = scratch.materialize_iteration(
        first_df, first_df.selectExpr("id + 1 AS id")
    )
    assert (collect_sorted(source_df), collect_sorted(second_df)) == (
        [(0,), (1,), (2,)],
        [(2,), (3,), (4,)],
    )
    assert not any(paths.exists(spark, file) for file in first_files)


def test_silver_rejects_null_order_id(spark, warehouse):
    with pytest.raises(PySparkException, match="order_id is null"):
        warehouse.silver.append(make_silver_df(spark, [{"order_id": None}]))


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    (tmp_path / "unrelated").touch()
    with settings(session, {"spark.checkpoint.dir": str(tmp_path)}), scratch.scope(
        session
    ):
        files = scratch.materialize(session.range(10)).inputFiles()
        assert files and all(file.startswith(tmp_path.as_uri()) for file in files)
    assert not any(paths.exists(session, file) for file in files)
    assert (tmp_path / "unrelated").exists()
