"""End-to-end CLI tests, from file ingestion to query results."""

from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest

from ordermill import cli, schemas
from ordermill.functions.dates import Period
from ordermill.quality.rules import REVENUE_MISMATCH
from tests.support import (
    NOON,
    make_csv_text,
    december,
    make_event,
    make_df,
    make_raw_df,
    run,
    make_silver_df,
    table,
    collect_sorted,
)

EXPORT_FILE_NAME = "orders_20261201.csv"


@pytest.fixture
def command(spark, capsys) -> Callable[..., str]:
    def run_cli(*args) -> str:
        assert cli.main([str(arg) for arg in args], spark) == 0
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def bucket(tmp_path) -> Path:
    incoming = tmp_path / "bucket" / "incoming"
    incoming.mkdir(parents=True)
    (incoming / EXPORT_FILE_NAME).write_text(
        make_csv_text({}, {"order_id": "B", "revenue": "7"})
    )
    return incoming.parent


def test_load_and_query_reflect_rule_changes(
    spark, command, bucket, warehouse, tmp_path
):
    common_args = ("--warehouse", warehouse.root, "--today", "2026-12-03")
    assert "SUCCESS" in command("load", "--landing", bucket, *common_args)
    assert "$17.00" in command(
        "ask", *common_args, "--question", "How did we do last month?"
    )
    command("rebuild", *common_args, "--block", REVENUE_MISMATCH)
    assert "$10.00" in command(
        "ask", *common_args, "--question", "How did we do last month?"
    )
    command(
        "run",
        "dead_letter_top_reasons",
        warehouse.root,
        "--today",
        "2026-12-03",
        "--output",
        tmp_path / "report",
    )
    assert collect_sorted(spark.read.parquet(str(tmp_path / "report"))) == [
        (REVENUE_MISMATCH, 1, 1)
    ]
    (bucket / "incoming" / "orders_20261202.csv").write_text(
        make_csv_text({"order_id": "C", "revenue": "7"})
    )
    command("load", "--landing", bucket, *common_args)
    assert (
        collect_sorted(warehouse.dead_letter.read(), "failure_reasons")
        == [([REVENUE_MISMATCH],)] * 2
    )


def test_cost_drift_and_erasure_commands(spark, command, warehouse, tmp_path):
    common_args = ("--warehouse", warehouse.root)
    costs_path = str(tmp_path / "costs")
    warehouse.silver.append(make_silver_df(spark, [{}]))
    assert "2026-11-30" in command("check-marts", *common_args)
    assert "orders_silver" in command("erase", *common_args, "--customers", "C1")
    assert collect_sorted(warehouse.silver.read(), "customer_id", "customer_email") == [
        (None, None)
    ]
    assert "2026-11-30" not in command("check-marts", *common_args)
    table(spark, "product_name string, unit_cost int", [("Kettle", 4)]).write.parquet(
        costs_path
    )
    command("set-costs", *common_args, "--costs", costs_path)
    question_args = (
        "--today",
        "2026-12-03",
        "--asked",
        "Which category has the best margin?",
        "Any news?",
    )
    assert "What do you mean" in command(
        "ask-all", *common_args, "--answers", tmp_path / "answers", *question_args
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "answers" / "answer_1")), "basis", "margin"
    ) == [("unit_cost", 2)]


def test_backfill_and_screen_date_refresh_marts(spark, command, warehouse):
    warehouse.raw.append(
        make_raw_df(
            spark,
            [{"order_id": f"O{day}", "load_date": december(day)} for day in (1, 2, 3)],
        )
    )
    command("backfill", "--warehouse", warehouse.root, "--loads", "..2026-12-02")
    assert collect_sorted(warehouse.dim_store.read(), "total_orders") == [(2,)]
    command("screen-date", "--warehouse", warehouse.root, "--load-date", "2026-12-03")
    assert collect_sorted(warehouse.dim_store.read(), "total_orders") == [(3,)]


def test_maintenance_commands(spark, command, bucket, warehouse, tmp_path):
    common_args = ("--warehouse", warehouse.root)
    events_path = str(tmp_path / "events")
    updates_path = str(tmp_path / "updates")
    make_df(
        spark, schemas.FILE_EVENTS, [make_event("e", f"incoming/{EXPORT_FILE_NAME}")]
    ).write.parquet(events_path)
    make_df(
        spark, schemas.STATUS_UPDATES, [run("r", EXPORT_FILE_NAME, updated_at=NOON)]
    ).write.parquet(updates_path)
    warehouse.ledger.append(
        make_df(spark, schemas.LEDGER, [run("r", EXPORT_FILE_NAME, "IN_PROGRESS")])
    )
    warehouse.raw.append(make_raw_df(spark, [{}]))

    assert "|ok " in command("validate", "--landing", bucket)
    assert "|late " in command(
        "check-export", *common_args, "--events", events_path, "--today", "2026-12-01"
    )
    assert "SUCCESS" in command(
        "update-statuses", *common_args, "--updates", updates_path
    )
    assert "|true " in command(
        "list-orphans", *common_args, "--landing", bucket, "--now", "2999-01-01"
    )
    command("add-column", *common_args, "--name", "channel")
    assert collect_sorted(warehouse.raw.read(), "order_id", "channel") == [("A", None)]
    command("expire-raw", *common_args, "--today", "2026-12-03", "--days", 2)
    assert warehouse.raw.read().isEmpty()


def test_ambiguous_question_exits_with_clarification_prompt(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["ask", "--warehouse", str(tmp_path), "--question", "Any news?"], spark
        )
        == 2
    )
    assert "What do you mean" in capsys.readouterr().err


def test_parses_single_day_and_open_ended_periods():
    day = date(2026, 1, 31)
    assert cli.period("2026-01-31") == Period(day, day)
    assert cli.period("..2026-01-31") == Period(end=day)


def test_invalid_date_is_rejected_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.main(
            ["screen-date", "--warehouse", "anywhere", "--load-date", "2026-02-30"]
        )
