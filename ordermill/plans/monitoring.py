"""Plans that monitor the health of the feed, the loader and the dead-letter table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.dates import Period
from ordermill.monitoring import dead_letters, loads, service_levels
from ordermill.plans.snapshot import (
    END_OF_LOADING_DAY,
    FEED_START,
    LOADING_DAY,
    REPORTING_DAY,
    Snapshot,
)
from ordermill.sources import scratch


def dead_letter_top_reasons(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the most frequent rejection reasons over the last seven days."""
    return dead_letters.top_reasons(Snapshot(spark, folder).dead_letter, today)


def dead_letter_by_day(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Count rejections by load date and reason over the last seven days."""
    return dead_letters.reasons_by_day(Snapshot(spark, folder).dead_letter, today)


def dead_letter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample ten rejected rows per load date for manual inspection."""
    return dead_letters.inspection_sample(Snapshot(spark, folder).dead_letter)


def dead_letter_root_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent raw values for each field-level rejection reason."""
    return dead_letters.root_causes(Snapshot(spark, folder).dead_letter)


def dead_letter_export(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the rejected rows as CSV files that can be fixed and replayed, and return those rows."""
    target = target or scratch.new_path(spark, "dead-letter-export")
    return dead_letters.export_for_repair(Snapshot(spark, folder).dead_letter, target)


def dead_letter_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rejected orders were eventually loaded into silver and which are still missing."""
    snapshot = Snapshot(spark, folder)
    return dead_letters.order_recovery(snapshot.dead_letter, snapshot.silver)


def reject_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each load date's reject rate with that of the previous week."""
    snapshot = Snapshot(spark, folder)
    return loads.reject_rate_trend(snapshot.silver, snapshot.dead_letter)


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each flag on accepted order lines, by load date."""
    return loads.flag_counts(Snapshot(spark, folder).silver)


def load_audit(
    spark: SparkSession, folder: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Summarise files, rows and load times over the last thirty days."""
    return loads.load_audit(Snapshot(spark, folder).silver, today)


def missing_load_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar days with no load, grouped into gaps."""
    snapshot = Snapshot(spark, folder)
    return loads.missing_days(snapshot.raw, snapshot.silver, snapshot.dead_letter)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each file's row counts across the ledger, raw, silver and dead-letter tables."""
    snapshot = Snapshot(spark, folder)
    return loads.reconciliation(
        snapshot.ledger, snapshot.raw, snapshot.silver, snapshot.dead_letter
    )


def run_health(
    spark: SparkSession, folder: str, now: datetime = END_OF_LOADING_DAY
) -> DataFrame:
    """Report the loader's daily success rate, stuck runs and run durations."""
    return service_levels.run_health(Snapshot(spark, folder).ledger, now)


def ingestion_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily upload-to-load latency and the share of loads within the five-minute target."""
    snapshot = Snapshot(spark, folder)
    return service_levels.ingestion_latency(snapshot.file_events, snapshot.ledger)


def daily_export_deadline(
    spark: SparkSession,
    folder: str,
    since: date = FEED_START,
    today: date = LOADING_DAY,
) -> DataFrame:
    """Check whether each daily export arrived by the morning deadline, and record alerts for late or missing exports."""
    snapshot = Snapshot(spark, folder)
    arrivals = service_levels.export_arrivals(
        snapshot.file_events, Period(since, today)
    )
    return service_levels.record_export_alerts(
        snapshot.warehouse().table(service_levels.EXPORT_ALERTS), arrivals
    )
