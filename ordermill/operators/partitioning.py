"""Repartitioning for stages whose cost Spark cannot estimate from input size."""

from pyspark.sql import DataFrame

from ordermill.session import task_slots


def repartition_for_fan_out(df: DataFrame, *keys: str, at_least: int = 0) -> DataFrame:
    """Repartition across the whole cluster, into ``at_least`` or more partitions, before a step that multiplies rows.

    Adaptive execution sizes partitions by input bytes and would otherwise coalesce this work into a few tasks.
    """
    spark = df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return df.repartition(
        max(task_slots(spark), int(shuffle_partitions or 0), at_least), *keys
    )


def ensure_scan_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    A single highly compressed file can contain millions of rows. A scan with enough splits is not shuffled.
    """
    num_slots = task_slots(df.sparkSession)
    return (
        df.repartition(num_slots) if 2 * df.rdd.getNumPartitions() < num_slots else df
    )
