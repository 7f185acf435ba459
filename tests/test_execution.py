"""Tests for Spark physical plans: scan pruning, limit pushdown and skew join handling."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ordermill import schemas
from ordermill.jobs import refresh
from ordermill.monitoring import loads
from ordermill.operators.joins import lookup_join
from ordermill.plans import monitoring, sales
from ordermill.sources import scratch
from tests.support import (
    TODAY,
    data_files,
    december,
    settings,
    shuffled_columns,
    make_silver_df,
    snapshot_folder,
    collect_sorted,
    upload,
)


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_drill_down_pushes_down_filters_and_prunes_pii_columns(spark, capsys):
    plan = capture_query_plan(
        sales.store_day_orders(
            spark, snapshot_folder("sf0.001"), "Main", date(2026, 1, 2)
        ),
        capsys,
    )
    assert "EqualTo(store_name,Main)" in plan
    assert "GreaterThanOrEqual(order_date,2026-01-02)" in plan
    assert not any(column in plan for column in schemas.PERSONAL_COLUMNS)


def test_load_audit_prunes_partitions(spark, warehouse, capsys):
    warehouse.silver.append(make_silver_df(spark, [{}]))
    plan = capture_query_plan(loads.load_audit(warehouse.silver.read(), TODAY), capsys)
    assert any(
        "PartitionFilters" in line and "2026-11-03" in line
        for line in plan.splitlines()
    )


def test_warehouse_date_queries_scan_only_required_partitions(spark, warehouse, capsys):
    days = [(1, 1), (1, 5), (2, 2), (3, 3)]
    rows = [
        {"order_date": december(order_day), "load_date": december(load_day)}
        for order_day, load_day in days
    ]
    warehouse.silver.append(make_silver_df(spark, rows))
    refresh.rebuild_marts(warehouse)
    orders_df = sales.store_day_orders(spark, warehouse.root, "Main", december(1))
    assert {file.split("/")[-2] for file in orders_df.inputFiles()} == {
        "load_date=2026-12-01",
        "load_date=2026-12-05",
    }
    assert orders_df.count() == 2
    plan = capture_query_plan(
        sales.day_vs_last_week(spark, warehouse.root, TODAY), capsys
    )
    assert "fct_daily_revenue" in plan and "silver" not in plan
    assert any(
        "PartitionFilters" in line and "2026-12-02" in line
        for line in plan.splitlines()
    )


def test_materialize_splits_large_output_into_row_groups(spark):
    (file,) = scratch.materialize(spark.range(0, 500_000, 1, 1)).inputFiles()
    assert pq.read_metadata(file.removeprefix("file://")).num_row_groups > 1


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    plan = capture_query_plan(
        monitoring.dead_letter_sample(spark, snapshot_folder("sf0.001")), capsys
    )
    assert "row_number(), 10, Partial" in plan


def test_non_broadcast_lookup_join_splits_skewed_partition(spark, capsys):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    with settings(spark, skew_conf):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in capture_query_plan(joined_df, capsys)


@pytest.mark.parametrize(
    ("day", "is_shuffled"), [("id div 7500", False), ("id % 40", True)]
)
def test_large_write_shuffles_only_when_load_dates_are_interleaved(
    spark, warehouse, written_plans, day, is_shuffled
):
    column_exprs = {
        "load_date": f"date_add(DATE'2026-01-01', int({day}))",
        "row_ordinal": "id",
    }
    columns = (
        f"{column_exprs.get(name, 'NULL')} AS {name}" for name in schemas.DEAD_LETTER
    )
    warehouse.dead_letter.append(spark.range(0, 300_000, 1, 8).selectExpr(*columns))
    assert bool(shuffled_columns(written_plans)) == is_shuffled
    assert len(data_files(warehouse.dead_letter.path)) == 40
    assert (
        collect_sorted(
            warehouse.dead_letter.read().groupBy("load_date").count(), "count"
        )
        == [(7500,)] * 40
    )
