"""Path utilities backed by the Hadoop file systems that Spark uses."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from ordermill.session import preferring, task_slots

# Order lines compress so well that a default-sized row group holds millions of rows, which later scans cannot split.
_SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "200000"}
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def existing_children(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the named entries that exist in ``folder``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return [
        f"{folder}/{name}"
        for name in names
        if file_system.exists(hadoop_path.suffix(f"/{name}"))
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within the same file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_options(path: str) -> dict[str, str]:
    """Return the writer options for a qualified path."""
    return _SMALL_ROW_GROUPS | (_NO_CHECKSUM_FILES if path.startswith("file:") else {})


def max_split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark lists folders in a single wave of tasks instead of one task per folder."""
    return preferring(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_slots(spark)
            )
        },
    )


def driver_side_listing(spark: SparkSession, *folders: str) -> AbstractContextManager:
    """Return a context in which Spark lists files on the driver, provided that all folders are locally mounted.

    A file stream has already listed the files in its batch, but still launches a job to fetch each file's status.
    That only pays off on a remote store, where every lookup is a network request.
    """
    all_local = all(folder.startswith("file:") for folder in folders)
    driver_listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
    }
    return preferring(spark, driver_listing_conf if all_local else {})


def parallel_writes(spark: SparkSession) -> AbstractContextManager:
    """Return a context that limits partition coalescing for small writes, as one task would open files serially."""
    return preferring(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def small_input_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context with input splits small enough to sort in memory, where rows are far larger than on disk."""
    return preferring(spark, {"spark.sql.files.maxPartitionBytes": "16m"})
