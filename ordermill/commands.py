"""Commands that an operator or scheduler runs against a live landing zone and warehouse.

Each function is one sub-command, and its parameters are that command's options.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.analytics import questions
from ordermill.analytics.saved_reports import Defaults
from ordermill.functions.dates import Period, collect_distinct_dates
from ordermill.ingest import ledger
from ordermill.jobs import erasure, housekeeping, loader, recovery, refresh, screen
from ordermill.jobs.answers import AnswerStore
from ordermill.jobs.loader import Loader
from ordermill.monitoring import drift, service_levels
from ordermill.quality import rulebook
from ordermill.quality.rules import BLOCK, FLAG
from ordermill.sources.landing import LandingZone
from ordermill.sources.warehouse import PRODUCT_COSTS, Warehouse
from ordermill.streaming import files

log = logging.getLogger(__name__)


def _read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def _create_loader(
    spark: SparkSession, landing: str, warehouse: str, today: date | None
) -> Loader:
    return Loader(
        LandingZone(spark, landing),
        Warehouse(spark, warehouse),
        today,
        incremental_marts=True,
    )


def validate(spark: SparkSession, landing: str) -> DataFrame:
    """Validate the name, header and structure of every incoming CSV file without loading it."""
    return loader.validate_incoming(LandingZone(spark, landing))


def load(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    today: date,
    events: str | None = None,
    rebuild_marts: bool = False,
) -> DataFrame:
    """Register new files in the ledger, load them into raw, run quality checks, update the marts and archive."""
    file_events = _read_parquet(spark, events, schemas.FILE_EVENTS) if events else None
    return replace(
        _create_loader(spark, landing, warehouse, today),
        incremental_marts=not rebuild_marts,
    ).run(file_events)


def watch(
    spark: SparkSession, landing: str, warehouse: str, interval: str | None = None
) -> None:
    """Load files as they arrive, polling at the given interval (e.g. "1 minute"); without one, stop when caught up."""
    files.watch(_create_loader(spark, landing, warehouse, None), interval)


def replay(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    today: date,
    only: Sequence[str] = (),
) -> DataFrame:
    """Reload corrected, re-uploaded files whose names are already in the ledger."""
    return recovery.replay_known_files(
        _create_loader(spark, landing, warehouse, today), only
    )


def resume(spark: SparkSession, landing: str, warehouse: str, today: date) -> DataFrame:
    """Resume every load that the ledger shows as failed or stuck."""
    return recovery.resume_unfinished(_create_loader(spark, landing, warehouse, today))


def restore(
    spark: SparkSession, landing: str, warehouse: str, loads: Period = Period()
) -> DataFrame:
    """Reload archived files whose raw rows have expired or been lost."""
    return recovery.restore_from_archive(
        LandingZone(spark, landing), Warehouse(spark, warehouse), loads
    )


def screen_date(
    spark: SparkSession, warehouse: str, load_date: date, today: date
) -> DataFrame:
    """Run or rerun quality checks for one load date, replace its silver and dead-letter rows, and update the marts."""
    tables = Warehouse(spark, warehouse)
    counters = screen.run_load_date(tables, load_date, today)
    refresh.update_marts(tables, [load_date])
    return counters


def backfill(
    spark: SparkSession, warehouse: str, today: date, loads: Period = Period()
) -> DataFrame:
    """Run quality checks for a range of load dates (default: all) as if processed daily, and update the marts."""
    tables = Warehouse(spark, warehouse)
    counters = screen.backfill(tables, today, loads)
    refresh.update_marts(tables, collect_distinct_dates(counters))
    return counters


def set_rules(
    spark: SparkSession,
    warehouse: str,
    block: Sequence[str] = (),
    flag: Sequence[str] = (),
    duplicate_key: str | None = None,
) -> DataFrame:
    """Set quality rule severities for future loads and replays, and list all versions. Existing rows are unchanged."""
    tables = Warehouse(spark, warehouse)
    policy = rulebook.in_force(tables)[1].regraded(
        dict.fromkeys(flag, FLAG) | dict.fromkeys(block, BLOCK)
    )
    rulebook.enact(
        tables, replace(policy, duplicate_key=duplicate_key or policy.duplicate_key)
    )
    return tables.table(rulebook.VERSIONS).read().orderBy("rule_version")


def rebuild(
    spark: SparkSession,
    warehouse: str,
    today: date,
    block: Sequence[str] = (),
    flag: Sequence[str] = (),
    duplicate_key: str | None = None,
) -> DataFrame:
    """Rerun quality checks on all raw data and rebuild the marts. Rule changes persist, as with set-rules."""
    set_rules(spark, warehouse, block, flag, duplicate_key)
    tables = Warehouse(spark, warehouse)
    recovery.rebuild_from_raw(tables, today)
    return refresh.compute_mart_totals(tables)


def refresh_marts(
    spark: SparkSession, warehouse: str, load_dates: Sequence[date] = ()
) -> DataFrame:
    """Rebuild the marts from silver, or update them incrementally for the given load dates."""
    tables = Warehouse(spark, warehouse)
    if load_dates:
        refresh.update_marts(tables, load_dates)
    else:
        refresh.rebuild_marts(tables)
    return refresh.compute_mart_totals(tables)


def check_marts(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the order dates on which the daily fact table has drifted from silver."""
    tables = Warehouse(spark, warehouse)
    return drift.daily_revenue_drift(tables.daily_revenue.read(), tables.silver.read())


def set_costs(spark: SparkSession, warehouse: str, costs: str) -> None:
    """Store a Parquet table of product_name and unit_cost for use in margin calculations."""
    Warehouse(spark, warehouse).table(PRODUCT_COSTS).overwrite(
        spark.read.parquet(costs)
    )


def erase(
    spark: SparkSession,
    warehouse: str,
    customers: Sequence[str] = (),
    listed_in: str | None = None,
) -> DataFrame:
    """Erase the personal data of the given customers, and of each customer_id listed in a Parquet table."""
    customer_ids = erasure.create_customer_ids_df(spark, customers)
    if listed_in:
        customer_ids = customer_ids.union(
            spark.read.parquet(listed_in).select("customer_id")
        )
    return erasure.erase_customers(Warehouse(spark, warehouse), customer_ids)


def update_statuses(spark: SparkSession, warehouse: str, updates: str) -> DataFrame:
    """Apply a Parquet table of status changes to the ledger."""
    status_updates = _read_parquet(spark, updates, schemas.STATUS_UPDATES)
    return ledger.apply_status_updates(
        Warehouse(spark, warehouse).ledger, status_updates
    )


def add_column(spark: SparkSession, warehouse: str, name: str) -> None:
    """Add an optional source column to the raw table schema for future loads."""
    Warehouse(spark, warehouse).add_source_column(name)


def expire_raw(
    spark: SparkSession,
    warehouse: str,
    today: date,
    days: int = housekeeping.RAW_RETENTION_DAYS,
) -> DataFrame:
    """Delete raw rows for load dates that have reached the end of their retention period."""
    return housekeeping.expire_raw(Warehouse(spark, warehouse), today, days)


def list_orphans(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    now: datetime,
    days: int = housekeeping.INCOMING_RETENTION_DAYS,
) -> DataFrame:
    """List stale objects in the incoming folder, and whether a file with the same name was loaded."""
    runs = Warehouse(spark, warehouse).ledger.read()
    return housekeeping.expire_incoming(LandingZone(spark, landing), runs, now, days)


def check_export(
    spark: SparkSession, warehouse: str, events: str, today: date
) -> DataFrame:
    """Record an alert if today's export had not arrived by the morning deadline."""
    arrivals = service_levels.export_arrivals(
        _read_parquet(spark, events, schemas.FILE_EVENTS), Period(today, today)
    )
    alerts = Warehouse(spark, warehouse).table(service_levels.EXPORT_ALERTS)
    return service_levels.record_export_alerts(alerts, arrivals)


def ask(spark: SparkSession, warehouse: str, question: str, today: date) -> DataFrame:
    """Answer a natural-language sales question from the stored marts."""
    answer = questions.answer_question(
        question, refresh.read_marts(Warehouse(spark, warehouse)), Defaults.on(today)
    )
    if answer.assumed:
        log.info("Assumed: %s", "; ".join(answer.assumed))
    if answer.rows_left_out:
        log.info("The list leaves out %d further row(s)", answer.rows_left_out)
    return answer.rows


def ask_all(
    spark: SparkSession, warehouse: str, asked: Sequence[str], answers: str, today: date
) -> DataFrame:
    """Write answers to several questions to a new folder, and list any assumptions or clarification requests."""
    marts = refresh.read_marts(Warehouse(spark, warehouse))
    return (
        AnswerStore(spark, answers)
        .answer_all(asked, marts, Defaults.on(today))
        .orderBy("question_no")
    )


COMMANDS = (
    validate,
    load,
    watch,
    replay,
    resume,
    restore,
    screen_date,
    backfill,
    set_rules,
    rebuild,
    refresh_marts,
    check_marts,
    set_costs,
    erase,
    update_statuses,
    add_column,
    expire_raw,
    list_orphans,
    check_export,
    ask,
    ask_all,
)
