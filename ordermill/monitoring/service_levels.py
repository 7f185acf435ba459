"""Service-level metrics for export timeliness, loader reliability and ingestion latency."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import (
    MICROS_PER_SECOND,
    Period,
    micros_between,
    seconds_between,
    utc_date,
)
from ordermill.ingest import ledger, routing
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import with_row_numbers
from ordermill.sources.landing import INCOMING
from ordermill.sources.scratch import materialize
from ordermill.sources.table import Layout, Table

EXPORT_DEADLINE = time(10, 0)
EXPORT_TIME_ZONE = "Asia/Kolkata"
RUN_TIME_LIMIT_SECONDS = 540
SUCCESS_TARGET_PERCENT = 99
INGESTION_TARGET_SECONDS = 300

EXPORT_ALERTS = Layout(
    "meta/export_alerts",
    {
        "export_date": "date",
        "status": "string",
        "first_arrival": "timestamp",
        "minutes_late": "bigint",
    },
    "export_year",
    derived_from="year(export_date)",
    cluster=("export_date",),
)


def export_arrivals(
    events: DataFrame,
    period: Period,
    deadline: time = EXPORT_DEADLINE,
    time_zone: str = EXPORT_TIME_ZONE,
) -> DataFrame:
    """Return each daily export's first arrival in the incoming folder and its status against the local deadline."""
    is_in_incoming_root = F.col("object_name") == F.concat(
        F.lit(f"{INCOMING}/"), routing.base_name()
    )
    arrivals = (
        events.filter(is_in_incoming_root)
        .groupBy(routing.export_date(routing.base_name()).alias("export_date"))
        .agg(
            F.min("time_created").alias("first_arrival"),
            F.count_distinct("generation").alias("uploads"),
        )
        .filter(period.holds("export_date"))
    )
    calendar = events.sparkSession.range(
        0, (period.end - period.start).days + 1, 1, 1
    ).select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("export_date")
    )
    date_parts = (extract("export_date") for extract in (F.year, F.month, F.day))
    due_at = F.make_timestamp(
        *date_parts,
        *map(F.lit, (deadline.hour, deadline.minute, deadline.second, time_zone)),
    )
    return (
        calendar.join(arrivals, "export_date", "left")
        .withColumn("delay", micros_between(due_at, "first_arrival"))
        .selectExpr(
            "export_date",
            "CASE WHEN delay > 0 THEN 'late' WHEN delay <= 0 THEN 'on_time' ELSE 'missing' END AS status",
            "first_arrival",
            "coalesce(uploads, 0) AS uploads",
            f"if(delay > 0, delay div {60 * MICROS_PER_SECOND}, NULL) AS minutes_late",
        )
    )


def record_export_alerts(alerts: Table, arrivals: DataFrame) -> DataFrame:
    """Upsert an alert per late or missing export, delete alerts for on-time exports, and return ``arrivals``."""
    arrivals = materialize(arrivals)
    alerts.merge(arrivals, ["export_date"], delete_when="status = 'on_time'")
    return arrivals


def daily_percentiles(durations: DataFrame, date_col: str) -> DataFrame:
    """Compute the exact median and 95th percentile of ``seconds`` per day, without interpolation."""
    ranked = with_row_numbers(
        durations.select(date_col, "seconds"), [date_col], ["seconds"], "position", "n"
    )
    return ranked.groupBy(date_col).agg(
        F.expr(
            "max(seconds) FILTER (WHERE position = (n + 1) div 2) AS median_seconds"
        ),
        F.expr(
            "max(seconds) FILTER (WHERE position = (95 * n + 99) div 100) AS p95_seconds"
        ),
    )


def run_health(runs: DataFrame, now: datetime) -> DataFrame:
    """Summarize run outcomes, success rate against target and successful run durations per UTC day."""
    runs = runs.withColumn("run_date", utc_date("processed_at"))
    status = F.col("pipeline_status")
    exceeds_time_limit = (
        seconds_between("processed_at", F.lit(now)) > RUN_TIME_LIMIT_SECONDS
    )
    outcomes = runs.groupBy("run_date").agg(
        F.count("*").alias("runs"),
        F.count_if(ledger.has_succeeded()).alias("succeeded"),
        F.count_if(status == ledger.FAILED).alias("failed"),
        F.count_if((status == ledger.IN_PROGRESS) & exceeds_time_limit).alias("stuck"),
    )
    durations = finished_runs(runs).withColumn(
        "seconds", seconds_between("processed_at", "updated_at")
    )
    rate_cols = {
        "success_rate": F.expr("succeeded / runs"),
        "meets_target": F.expr(f"100 * succeeded >= {SUCCESS_TARGET_PERCENT} * runs"),
    }
    return outcomes.withColumns(rate_cols).join(
        daily_percentiles(durations, "run_date"), "run_date", "left"
    )


def ingestion_latency(
    events: DataFrame, runs: DataFrame, target_seconds: int = INGESTION_TARGET_SECONDS
) -> DataFrame:
    """Summarize landing-to-load latency and the share of loads under the target per UTC upload date."""
    uploads = events.select("event_id", "time_created").distinct()
    latencies = materialize(
        lookup_join(finished_runs(runs), uploads, ["event_id"], "inner").select(
            utc_date("time_created").alias("upload_date"),
            seconds_between("time_created", "updated_at").alias("seconds"),
        )
    )
    daily_counts = latencies.groupBy("upload_date").agg(
        F.expr("count(*) AS loads"),
        F.count_if(F.col("seconds") < target_seconds).alias("within_target"),
    )
    daily_stats = daily_counts.withColumn(
        "target_share", F.expr("within_target / loads")
    )
    return daily_stats.join(daily_percentiles(latencies, "upload_date"), "upload_date")


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs that have an end timestamp."""
    return runs.filter(ledger.has_succeeded() & F.col("updated_at").isNotNull())
