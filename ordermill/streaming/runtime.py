"""Shared streaming helpers for sources, checkpoints and ``foreachBatch`` processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.schemas import Schema, to_ddl
from ordermill.session import preferring, task_slots
from ordermill.sources import paths, scratch
from ordermill.sources.warehouse import Warehouse

# Late data must not be dropped, so state never expires and has to be stored off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_parquet_stream(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the given schema."""
    paths.make_folder(spark, folder)
    return spark.readStream.schema(to_ddl(schema)).parquet(
        folder, recursiveFileLookup=True
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query ``name``, or resume it from its checkpoint.

    It triggers every ``interval``, such as ``"1 minute"``. Without one, it processes the available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    one_store_per_core = {
        "spark.sql.shuffle.partitions": str(task_slots(warehouse.spark))
    }
    with preferring(warehouse.spark, _ROCKSDB_STATE_CONF | one_store_per_core):
        return (
            writer.option("checkpointLocation", warehouse.stream_checkpoint(name))
            .trigger(**trigger)
            .start()
        )


def per_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that materializes each micro-batch, passes it to ``handle`` and then deletes its scratch files.

    Spark may replay the last batch after a restart, so ``handle`` must be idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(spark):
            handle(scratch.materialize(batch_df, spark), batch_id)

    return stream.writeStream.foreachBatch(process_batch)
