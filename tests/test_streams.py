"""Tests for streaming queries across micro-batches, restarts and batch replay after a failure."""

from collections.abc import Callable
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill import schemas
from ordermill.marts import core
from ordermill.quality.rules import DUPLICATE_LINE, SEEN_PREVIOUSLY
from ordermill.streaming import events, lines, runtime
from tests.support import (
    NOON,
    TODAY,
    december,
    make_event,
    make_df,
    make_raw_df,
    run,
    make_silver_df,
    collect_sorted,
    upload,
)


@pytest.fixture
def run_twice(monkeypatch) -> Callable[[Callable[[], StreamingQuery]], None]:
    """Return a runner that fails a query between writing and committing a micro-batch, then restarts it."""
    original_per_batch = runtime.per_batch

    def failing_per_batch(stream_df: DataFrame, handle: Callable):
        def handle_and_fail(*args) -> None:
            handle(*args)
            raise OSError("stopped after writing")

        return original_per_batch(stream_df, handle_and_fail)

    def fail_and_restart(start_query: Callable[[], StreamingQuery]) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after writing"
        ):
            patch.setattr(runtime, "per_batch", failing_per_batch)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


def write_and_read_feed(df: DataFrame, feed_dir) -> DataFrame:
    df.write.mode("append").parquet(str(feed_dir))
    return runtime.read_parquet_stream(df.sparkSession, str(feed_dir), dict(df.dtypes))


def test_admit_deduplicates_by_file_name_keeping_earliest_batch(
    spark, warehouse, tmp_path, run_twice
):
    warehouse.ledger.append(
        make_df(spark, schemas.LEDGER, [run("old", "known.csv", "FAILED")])
    )
    first_batch = [make_event("e1", "incoming/a.csv", 9)] * 3 + [
        make_event("e2", "incoming/known.csv"),
        make_event("e3", "other/c.csv"),
    ]
    second_batch = [
        make_event("e0", "incoming/eu/a.csv"),
        first_batch[0],
        make_event("e4", "incoming/A.csv"),
        make_event("e5", "incoming/A.csv"),
    ]
    for batch in (
        first_batch,
        [*second_batch, make_event("event-of-old", "incoming/a.csv", generation="2")],
    ):
        stream_df = write_and_read_feed(
            make_df(spark, schemas.FILE_EVENTS, batch), tmp_path / "feed"
        )
        run_twice(lambda: events.admit(stream_df, warehouse))
    admissions = collect_sorted(
        events.read_admissions(warehouse),
        "file_name",
        "event_id",
        "pipeline_status",
        "duplicates_skipped",
    )
    assert admissions == [
        ("A.csv", "e4", "IN_PROGRESS", 1),
        ("a.csv", "e1", "IN_PROGRESS", 4),
    ]
    assert (
        len(set(collect_sorted(warehouse.ledger.read(), "pipeline_id")))
        == warehouse.ledger.read().count()
        == 3
    )


def test_screening_deduplicates_lines_and_orders_across_batches(
    spark, warehouse, tmp_path, run_twice
):
    later_load = {"load_date": december(2)}
    raw_df = make_raw_df(
        spark,
        [
            {},
            {},
            {"order_id": "B"},
            later_load,
            later_load | {"order_id": "B"},
            later_load | {"order_id": "C"},
        ],
    )
    stream_df = write_and_read_feed(raw_df.filter("row_ordinal = 1"), tmp_path / "feed")
    lines.screen(stream_df, warehouse, TODAY).awaitTermination()
    write_and_read_feed(raw_df.filter("row_ordinal > 1"), tmp_path / "feed")
    run_twice(lambda: lines.screen(stream_df, warehouse, TODAY))
    assert collect_sorted(warehouse.silver.read(), "row_ordinal") == [(1,), (3,), (6,)]
    rejected_rows = collect_sorted(
        warehouse.dead_letter.read(), "row_ordinal", "failure_reasons"
    )
    assert rejected_rows == [
        (2, [DUPLICATE_LINE]),
        (4, [SEEN_PREVIOUSLY]),
        (5, [SEEN_PREVIOUSLY]),
    ]


def test_daily_revenue_does_not_double_count_batches_or_orders(
    spark, warehouse, tmp_path, run_twice
):
    first_batch = [
        {},
        {"order_date": TODAY + timedelta(9999)},
        {"category": None, "customer_id": None},
    ]
    second_batch = [
        {},
        {"order_id": "B", "customer_id": ""},
        {"category": None},
        {"order_date": TODAY - timedelta(999)},
    ]
    stream_df = write_and_read_feed(
        make_silver_df(spark, first_batch), tmp_path / "feed"
    )
    lines.maintain_daily_revenue(stream_df, warehouse).awaitTermination()
    write_and_read_feed(make_silver_df(spark, second_batch), tmp_path / "feed")
    run_twice(lambda: lines.maintain_daily_revenue(stream_df, warehouse))
    assert collect_sorted(warehouse.daily_revenue.read()) == collect_sorted(
        core.daily_revenue(make_silver_df(spark, first_batch + second_batch))
    )


def test_slow_load_alerts_once_regardless_of_arrival_order(spark, warehouse, tmp_path):
    def make_event_and_run(seconds: float) -> tuple[dict, dict]:
        completed_run = run(
            str(seconds), f"{seconds}.csv", updated_at=NOON + timedelta(seconds=seconds)
        )
        return (
            make_event(completed_run["event_id"], completed_run["object_name"]),
            completed_run,
        )

    (fast_event, fast_run), (threshold_event, threshold_run), (slow_event, slow_run) = (
        map(make_event_and_run, (299.999, 300, 900))
    )
    for event_batch, run_batch in (
        ([threshold_event, threshold_event, fast_event], [slow_run]),
        ([slow_event, threshold_event], [threshold_run, fast_run]),
    ):
        event_stream_df = write_and_read_feed(
            make_df(spark, schemas.FILE_EVENTS, event_batch), tmp_path / "events"
        )
        run_stream_df = write_and_read_feed(
            make_df(spark, schemas.LEDGER, run_batch), tmp_path / "runs"
        )
        query = events.alert_on_slow_loads(event_stream_df, run_stream_df, warehouse)
        query.awaitTermination()
    (join_operator,) = (
        operator
        for operator in query.lastProgress.stateOperators
        if "Join" in operator.operatorName
    )
    assert join_operator.numRowsUpdated == len([slow_event, threshold_run, fast_run])
    alerts_df = warehouse.table(events.SLOW_LOADS).read()
    assert collect_sorted(alerts_df, "pipeline_id", "latency_seconds") == [
        ("300", 300.0),
        ("900", 900.0),
    ]


def test_screening_does_not_flag_current_day_orders_after_midnight(
    spark, warehouse, tmp_path, monkeypatch
):
    query = lines.screen(
        write_and_read_feed(make_raw_df(spark, []), tmp_path / "feed"),
        warehouse,
        interval="100 milliseconds",
    )
    try:
        for day in (december(3), december(4)):
            monkeypatch.setattr(lines, "utc_today", lambda today=day: today)
            order_dates = (day, day + timedelta(9))
            orders = [
                {
                    "order_id": str(order_date.day),
                    "order_date": str(order_date),
                    "load_date": day,
                }
                for order_date in order_dates
            ]
            write_and_read_feed(
                make_raw_df(spark, orders).coalesce(1), tmp_path / "feed"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    flag_counts = dict(
        collect_sorted(warehouse.silver.read().selectExpr("order_id", "size(dq_flags)"))
    )
    assert flag_counts == {"3": 0, "4": 0, "12": 1, "13": 1}
