"""Enforce retention policies for the raw table and the incoming folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.dates import MICROS_PER_DAY, is_in_dates, micros_between
from ordermill.ingest import ledger, raw_table, routing
from ordermill.operators.joins import lookup_join
from ordermill.sources.landing import INCOMING, LandingZone
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

RAW_RETENTION_DAYS = 90
INCOMING_RETENTION_DAYS = 7


def expire_raw(
    warehouse: Warehouse, today: date, retention_days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Enforce the raw table's retention policy and report each load date's age and row counts before and after."""
    raw = warehouse.raw
    by_load_date = raw.read().groupBy("load_date")
    counts_before_df = materialize(
        by_load_date.agg(
            F.expr("count(DISTINCT source_file) AS files"), F.count("*").alias("before")
        )
    )
    expired_dates = raw_table.expire(raw, today, retention_days)
    counts_after_df = raw.read().groupBy("load_date").agg(F.count("*").alias("after"))
    return counts_before_df.join(counts_after_df, "load_date", "left").select(
        "load_date",
        F.datediff(F.lit(today), "load_date").alias("age_days"),
        is_in_dates("load_date", expired_dates).alias("expired"),
        "files",
        F.expr("before AS rows_before"),
        F.expr("coalesce(after, 0) AS rows_after"),
    )


def expire_incoming(
    landing: LandingZone,
    runs_df: DataFrame,
    now: datetime,
    retention_days: int = INCOMING_RETENTION_DAYS,
) -> DataFrame:
    """Expire objects in the incoming folder that are at least ``retention_days`` old.

    See :class:`LandingZone` for where files are physically deleted.

    Returns:
        The expired objects with their age and size, and whether any run in ``runs_df`` loaded a file of that name.
    """
    age_days = F.call_function(
        "div", micros_between("time_created", F.lit(now)), F.lit(MICROS_PER_DAY)
    ).cast("int")
    expired_df = (
        landing.objects(INCOMING)
        .withColumn("age_days", age_days)
        .filter(F.col("age_days") >= retention_days)
    )
    landing.remove(expired_df)
    loaded_files_df = (
        runs_df.filter(ledger.has_succeeded())
        .selectExpr("file_name", "true AS loaded")
        .distinct()
    )
    return lookup_join(
        expired_df.withColumn("file_name", routing.base_name()),
        loaded_files_df,
        ["file_name"],
    ).selectExpr(
        "object_name", "age_days", "size_bytes", "loaded IS NOT NULL AS name_loaded"
    )
