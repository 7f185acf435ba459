"""Streaming queries over file events: deduplication, ledger registration and slow-load alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import seconds_between
from ordermill.ingest import ledger
from ordermill.monitoring.service_levels import INGESTION_TARGET_SECONDS, finished_runs
from ordermill.sources.table import Layout
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import runtime

LOADABLE_EVENTS = Layout(
    "meta/loadable_events",
    {
        "event_id": "string",
        "object_name": "string",
        "file_name": "string",
        "dedupe_key": "string",
        "time_created": "timestamp",
    },
)
CANDIDATE_DELIVERIES = Layout(
    "meta/candidate_deliveries",
    {"file_name": "string", "deliveries": "bigint", "batch_id": "bigint"},
    "batch_id",
)
SLOW_LOADS = Layout(
    "meta/slow_loads",
    {
        "pipeline_id": "string",
        "event_id": "string",
        "file_name": "string",
        "time_created": "timestamp",
        "updated_at": "timestamp",
        "queued_seconds": "double",
        "latency_seconds": "double",
    },
)

ADMISSION_STREAM = "ledger_admission"


def deduplicate_events(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each loadable event from an at-least-once stream to ``LOADABLE_EVENTS`` exactly once."""
    unique_events = (
        ledger.loadable(events)
        .select(*LOADABLE_EVENTS.schema)
        .dropDuplicates(["event_id"])
    )
    writer = unique_events.writeStream.format("parquet").option(
        "path", warehouse.table(LOADABLE_EVENTS).path
    )
    return runtime.start(writer, warehouse, "event_deduplication", interval)


def admit(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert one ledger row for each new file name when its first event arrives, and count its deliveries."""
    admitted_by = warehouse.stream_checkpoint(ADMISSION_STREAM)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.admit(warehouse.ledger, batch_df, admitted_by)
        other_runs = warehouse.ledger.read().filter(
            F.col("pipeline_id") != ledger.run_id(admitted_by)
        )
        candidates = ledger.unknown(
            ledger.loadable(batch_df).groupBy(*ledger.IDENTITIES).count(), other_runs
        )
        counts = candidates.groupBy("file_name").agg(F.sum("count").alias("deliveries"))
        warehouse.table(CANDIDATE_DELIVERIES).overwrite_partitions(
            counts.withColumn("batch_id", F.lit(batch_id))
        )

    return runtime.start(
        runtime.per_batch(events, process_batch), warehouse, ADMISSION_STREAM, interval
    )


def read_admissions(warehouse: Warehouse) -> DataFrame:
    """Return the ledger rows inserted by :func:`admit`, each with its count of skipped duplicate deliveries."""
    stream_run_id = ledger.run_id(warehouse.stream_checkpoint(ADMISSION_STREAM))
    runs = warehouse.ledger.read().filter(F.col("pipeline_id") == stream_run_id)
    deliveries = warehouse.table(CANDIDATE_DELIVERIES).read()
    duplicate_counts = deliveries.groupBy("file_name").agg(
        F.expr("sum(deliveries) - 1 AS duplicates_skipped")
    )
    return runs.join(duplicate_counts, "file_name").select(
        "file_name",
        "pipeline_id",
        "event_id",
        "dedupe_key",
        "pipeline_status",
        "duplicates_skipped",
    )


def alert_on_slow_loads(
    events: DataFrame,
    runs: DataFrame,
    warehouse: Warehouse,
    target_seconds: float = INGESTION_TARGET_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``SLOW_LOADS`` each run that finished ``target_seconds`` or more after its file was uploaded.

    An event and its run may arrive in either order, with any delay between them. Events are deduplicated first, so
    each is stored in the join state only once.
    """
    uploads = events.select("event_id", "time_created").dropDuplicates(["event_id"])
    finished_df = finished_runs(runs).select(
        "pipeline_id", "event_id", "file_name", "processed_at", "updated_at"
    )
    alerts = (
        finished_df.join(uploads, "event_id")
        .withColumn("queued_seconds", seconds_between("time_created", "processed_at"))
        .withColumn("latency_seconds", seconds_between("time_created", "updated_at"))
        .filter(F.col("latency_seconds") >= target_seconds)
        .select(*SLOW_LOADS.schema)
    )
    writer = alerts.writeStream.format("parquet").option(
        "path", warehouse.table(SLOW_LOADS).path
    )
    return runtime.start(writer, warehouse, "slow_loads", interval)
