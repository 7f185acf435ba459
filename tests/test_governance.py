"""Tests for stored rules, customer erasure and mart drift detection. The malformed JSON is synthetic test data."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ordermill import schemas
from ordermill.functions.dates import Period
from ordermill.jobs import erasure, refresh
from ordermill.marts import core
from ordermill.monitoring import drift
from ordermill.quality.rules import Rule
from ordermill.sources.table import Table
from tests.support import (
    VALID_SOURCE_ROW,
    connect_duckdb,
    data_files,
    december,
    make_df,
    make_raw_df,
    make_silver_df,
    collect_sorted,
)


def test_erasure_recovers_from_interrupted_overwrite_and_preserves_other_data(
    spark, warehouse, monkeypatch, tmp_path
):
    target_row = {"customer_id": "\xa0c1 "}
    other_row = {"customer_id": "C2", "shipping_city": ""}
    order_lines = [
        {},
        target_row,
        other_row,
        {"customer_id": None},
        other_row | {"load_date": december(2)},
    ]
    edge_case_payload = {
        "note": 'said "customer_id": "C1"',
        "customer_id": "c1",
        "shipping_zip": 12345,
        "n": 1.5,
        "none": None,
    }
    raw_rows = [
        json.dumps(edge_case_payload),
        json.dumps(VALID_SOURCE_ROW | other_row),
        '{"customer_id": "C1", ',
    ]
    warehouse.add_source_column("channel")
    warehouse.raw.append(
        make_raw_df(spark, order_lines).selectExpr("*", "'web' AS channel")
    )
    warehouse.silver.append(make_silver_df(spark, order_lines))
    dead_letter_rows = [
        {"raw_row": raw_row, "load_date": december(1)} for raw_row in raw_rows
    ]
    warehouse.dead_letter.append(make_df(spark, schemas.DEAD_LETTER, dead_letter_rows))
    unaffected_files = data_files(f"{warehouse.raw.path}/load_date=2026-12-02")
    customer_ids_df = erasure.create_customer_ids_df(spark, ["C1", "C9"])
    original_overwrite = Table.overwrite_partitions

    def fail_during_silver_overwrite(table: Table, df) -> None:
        if table.path != warehouse.silver.path:
            return original_overwrite(table, df)
        Path(table.path.removeprefix("file:"), "load_date=2026-12-01").rename(
            tmp_path / "lost"
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "overwrite_partitions", fail_during_silver_overwrite)
        erasure.erase_customers(warehouse, customer_ids_df)
    assert collect_sorted(erasure.erase_customers(warehouse, customer_ids_df)) == [
        ("orders_dead_letter", december(1), 0, 3, 4),
        ("orders_raw", december(1), 0, 4, 7),
        ("orders_raw", december(2), 0, 1, 4),
        ("orders_silver", december(1), 0, 4, 7),
        ("orders_silver", december(2), 0, 1, 4),
    ]
    (redacted_json,) = {
        raw_row
        for (raw_row,) in collect_sorted(warehouse.dead_letter.read(), "raw_row")
    } - set(raw_rows[1:])
    assert json.loads(redacted_json) == edge_case_payload | {
        "customer_id": None,
        "shipping_zip": None,
    }
    assert (
        collect_sorted(refresh.order_view(warehouse), "customer_id", "revenue")
        == [(None, 10)] * 3 + [("C2", 10)] * 2
    )
    assert collect_sorted(
        warehouse.daily_revenue.read(), "orders", "units", "revenue"
    ) == [(1, 10, 50)]
    assert collect_sorted(warehouse.raw.read(), "channel") == [("web",)] * 5
    assert data_files(f"{warehouse.raw.path}/load_date=2026-12-02") == unaffected_files


def test_erasure_redaction_uses_single_scan_without_sort(
    spark, warehouse, written_plans
):
    warehouse.silver.append(make_silver_df(spark, [{}, {"customer_id": "C2"}]))
    erasure.erase_customers(warehouse, erasure.create_customer_ids_df(spark, ["C1"]))
    (redaction_plan,) = [plan for plan in written_plans if "_listed" in plan]
    assert ") Sort" not in redaction_plan and ") Union" not in redaction_plan
    assert collect_sorted(warehouse.silver.read(), "customer_id") == [(None,), ("C2",)]


def test_detects_drift_even_when_daily_totals_match(spark):
    unchanged_rows = [{"order_date": december(1), "category": None}]
    previous_df = make_silver_df(
        spark, [*unchanged_rows, {"category": None}, {}, {"order_date": december(2)}]
    )
    current_df = make_silver_df(
        spark, [*unchanged_rows, {"category": ""}, {"customer_id": None}]
    )
    assert drift.daily_revenue_drift(
        core.daily_revenue(current_df), current_df
    ).isEmpty()
    assert collect_sorted(
        drift.daily_revenue_drift(core.daily_revenue(previous_df), current_df)
    ) == [
        (date(2026, 11, 30), 1, 1, 1, 4, 4, 20, 20),
        (december(2), 0, 1, 0, 2, 0, 10, 0),
    ]
