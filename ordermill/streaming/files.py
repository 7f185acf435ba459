"""Streaming file ingestion from the loader's landing zone."""

import threading
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.ingest import ledger, routing
from ordermill.jobs.loader import Loader
from ordermill.jobs.recovery import resume_unfinished
from ordermill.operators.joins import semi_join
from ordermill.session import preferring, task_slots
from ordermill.sources import paths, scratch
from ordermill.sources.landing import HIDDEN_NAME_PATTERN, INCOMING
from ordermill.streaming import runtime

STREAM_NAME = "landing_folder"
SWEEP_SECONDS = 60
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Each batch joins its file listing many times, and every broadcast would first collect that listing on the driver.
_LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "512k"}


def watch(loader: Loader, interval: str | None = None) -> None:
    """Load new files every ``interval`` until stopped. Without an interval, load the available files and return.

    Spark's file source skips empty and hidden files. They are loaded with the next batch, or by a directory scan that
    runs every ``SWEEP_SECONDS`` and when the query terminates.
    """
    spark = loader.warehouse.spark
    lock = threading.Lock()
    terminated = False
    folders = loader.landing.root, loader.warehouse.root
    with paths.batched_listing(spark), paths.driver_side_listing(
        spark, *folders
    ), preferring(spark, _LOW_BROADCAST_THRESHOLD_CONF):
        query = start(loader, interval, lock)
        while not terminated:
            terminated = query.awaitTermination(SWEEP_SECONDS)
            with lock, scratch.scope(spark):
                runs, objects = _admit_files(loader, None, "sweep")
                if not runs.isEmpty():
                    loader.complete(runs, objects)


def start(
    loader: Loader,
    interval: str | None = None,
    lock: AbstractContextManager = nullcontext(),
) -> StreamingQuery:
    """Start a query that runs each batch of new files through the ledger, raw, screening, mart and archive stages.

    The stream contains only file names; the loader reads the contents in parallel splits. Each batch holds ``lock``,
    which is shared with any other writers to the warehouse.
    """
    landing = loader.landing
    warehouse = loader.warehouse
    incoming_path = f"{landing.root}/{INCOMING}"
    paths.make_folder(warehouse.spark, incoming_path)
    file_stream = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, ignoreMissingFiles=True, maxFileAge="36500d")
        .load(incoming_path)
        .select(landing.stored_name().alias("stored_name"))
        .coalesce(task_slots(warehouse.spark))
    )

    def process_batch(new_files: DataFrame, batch_id: int) -> None:
        admitted_by = f"{warehouse.stream_checkpoint(STREAM_NAME)}/{batch_id}"

        def read_batch_runs() -> DataFrame:
            return warehouse.ledger.read().filter(
                F.col("pipeline_id") == ledger.run_id(admitted_by)
            )

        with lock:
            is_replay = not read_batch_runs().isEmpty()
            runs, objects = _admit_files(loader, new_files, admitted_by)
            if is_replay:
                resume_unfinished(loader, read_batch_runs())
            elif not runs.isEmpty():
                loader.complete(runs, objects)

    return runtime.start(
        runtime.per_batch(file_stream, process_batch), warehouse, STREAM_NAME, interval
    )


def _admit_files(
    loader: Loader, new_files: DataFrame | None, admitted_by: str
) -> tuple[DataFrame, DataFrame]:
    """Register ``new_files`` and any files the stream skips in the ledger. Return the runs and the file listing."""
    objects = loader.landing.objects(INCOMING).withColumn(
        "file_name", routing.base_name()
    )
    pending_files = objects.filter(
        (F.col("size_bytes") == 0) | F.col("stored_name").rlike(HIDDEN_NAME_PATTERN)
    )
    if new_files is not None:
        pending_files = pending_files.unionByName(semi_join(objects, new_files))
    events = ledger.events_for(
        semi_join(objects, pending_files.select("file_name").distinct()),
        loader.landing.root,
    )
    return ledger.admit(loader.warehouse.ledger, events, admitted_by), objects
