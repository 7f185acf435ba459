"""Tests for monitoring reports on edge cases that are rare in the feed. The malformed JSON is synthetic."""

import csv
import json
from datetime import UTC, datetime, timedelta

from ordermill import schemas
from ordermill.functions.dates import Period
from ordermill.monitoring import dead_letters, loads, service_levels
from tests.support import (
    VALID_SOURCE_ROW,
    NOON,
    TODAY,
    december,
    make_event,
    make_df,
    run,
    make_silver_df,
    collect_sorted,
)


def make_dead_letter_df(spark, *raw_rows: str):
    defaults = {
        "failure_reasons": ["invalid_quantity", None],
        "source_file": "a.csv",
        "load_date": december(1),
    }
    return make_df(
        spark,
        schemas.DEAD_LETTER,
        [defaults | {"raw_row": raw_row} for raw_row in raw_rows],
    )


def test_repair_export_round_trips_rejected_values(spark, tmp_path):
    edge_case_row = VALID_SOURCE_ROW | {
        "order_id": " A ",
        "category": None,
        "quantity": "",
        "shipping_city": 'a,"b"\\\r\nc\né',
    }
    dead_letters.export_for_repair(
        make_dead_letter_df(
            spark, json.dumps(edge_case_row), json.dumps(edge_case_row), "{"
        ),
        str(tmp_path / "export"),
    )
    records = []
    for path in (tmp_path / "export" / "load_date=2026-12-01").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    expected = [
        dict.fromkeys(edge_case_row, ""),
        edge_case_row | {"category": ""},
        edge_case_row | {"category": ""},
    ]
    assert sorted(records, key=lambda record: record["order_id"]) == expected


def test_malformed_json_counts_as_null_and_null_differs_from_empty(spark):
    malformed_json = '{"quantity": "x", ', '{"quantity": "x"} and more', "[]", ""
    dead_letter_df = make_dead_letter_df(
        spark,
        *malformed_json,
        "{}",
        '{"quantity": null}',
        '{"quantity": ""}',
        '{"quantity": " x"}\n',
    )
    causes = collect_sorted(
        dead_letters.root_causes(dead_letter_df),
        "value_rank",
        "raw_value",
        "row_count",
        "share",
    )
    assert causes == [(1, None, 6, 0.75), (2, "", 1, 0.125), (3, " x", 1, 0.125)]


def test_export_at_exactly_0430_utc_is_on_time(spark):
    delays = {1: timedelta(), 2: timedelta(microseconds=1), 3: timedelta(seconds=119)}
    uploads = [
        make_event(str(day), f"incoming/orders_2026120{day}.csv")
        | {"time_created": datetime(2026, 12, day, 4, 30, tzinfo=UTC) + delay}
        for day, delay in delays.items()
    ]
    events_df = make_df(
        spark,
        schemas.FILE_EVENTS,
        [*uploads, make_event("nested", "incoming/eu/orders_20261204.csv")],
    )
    arrivals_df = service_levels.export_arrivals(
        events_df, Period(december(1), december(4))
    )
    expected = [("on_time", None), ("late", 0), ("late", 1), ("missing", None)]
    assert [
        row[1:]
        for row in collect_sorted(arrivals_df, "export_date", "status", "minutes_late")
    ] == expected


def test_percentiles_use_nearest_rank_and_thresholds_are_exclusive(spark):
    completed_runs = [
        run(str(n), f"{n}.csv", updated_at=NOON + timedelta(seconds=15 * n))
        for n in range(1, 22)
    ]
    runs_df = make_df(
        spark,
        schemas.LEDGER,
        [
            *completed_runs,
            run("open", "open.csv", "IN_PROGRESS"),
            run("bad", "x", "FAILED"),
        ],
    )
    for seconds, stuck_count in ((540, 0), (541, 1)):
        health_df = service_levels.run_health(
            runs_df, NOON + timedelta(seconds=seconds)
        )
        assert collect_sorted(health_df) == [
            (december(1), 23, 21, 1, stuck_count, 21 / 23, False, 165, 300)
        ]
    events_df = make_df(
        spark,
        schemas.FILE_EVENTS,
        [make_event(row["event_id"], row["object_name"]) for row in completed_runs * 2],
    )
    assert collect_sorted(service_levels.ingestion_latency(events_df, runs_df)) == [
        (december(1), 21, 19, 19 / 21, 165, 300)
    ]


def test_load_reports_count_calendar_days(spark):
    ages = (31, 30, 23, 22)
    silver_df = make_silver_df(
        spark, [{"load_date": TODAY - timedelta(age)} for age in ages]
    )
    dead_letter_df = make_df(
        spark,
        schemas.DEAD_LETTER,
        [{"load_date": TODAY - timedelta(age)} for age in (30, 22)],
    )
    assert collect_sorted(loads.load_audit(silver_df, TODAY), "load_date") == [
        (TODAY - timedelta(age),) for age in ages[1:]
    ]
    assert (
        collect_sorted(
            loads.missing_days(silver_df, dead_letter_df), "gap_start", "gap_days"
        )
        == [(TODAY - timedelta(29), 6)] * 6
    )
    trend = collect_sorted(
        loads.reject_rate_trend(silver_df, dead_letter_df).drop("accepted", "rejected")
    )
    assert [row[1:] for row in trend] == [
        (0, None, None),
        (0.5, 0, None),
        (0, 0.5, 0),
        (0.5, 0, None),
    ]
