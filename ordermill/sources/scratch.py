"""This run's own folder below ``spark.checkpoint.dir``.

Intermediate results are written there, so they outlive any executor. The folder gets a fresh random name and is
removed when the run ends. It is the only place in which the library removes files.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import run_concurrently, is_local
from ordermill.sources import paths

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _run_folder(spark: SparkSession) -> str:
    shared_folder = _shared_folder(spark)
    with _run_folders_lock:
        if shared_folder not in _run_folders:
            folder = paths.qualify(
                spark, f"{shared_folder}/ordermill-{uuid.uuid4().hex}"
            )
            file_system, hadoop_path = paths.resolve_hadoop_path(spark, folder)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _run_folders[shared_folder] = folder
        return _run_folders[shared_folder]


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{_scope.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def is_owned_by_run(path: str) -> bool:
    """Return whether a fully qualified path is inside a scratch directory created by this run."""
    return any(path.startswith(folder + "/") for folder in tuple(_run_folders.values()))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so they do not accumulate in a long-running stream."""
    folder = new_path(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        _delete_scratch_folder(spark, folder)


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = paths.resolve_hadoop_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. If ``spark`` is given, bind the result to that session.

    The result is backed by Parquet, so downstream steps benefit from column pruning and Spark chooses between a
    broadcast and a shuffle join based on its actual size.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, new_path(spark, "step"))


def _write_and_reload(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    rows.write.options(**paths.write_options(folder)).parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files of a :func:`materialize` result that will not be read again. No-op for other DataFrames."""
    if folder := _materialized_folders.pop(df, None):
        _delete_scratch_folder(df.sparkSession, folder)


def materialize_iteration(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """:func:`materialize` the next iteration of a loop, then :func:`release` the previous one."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df


def result_of(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, :func:`materialize` its result and delete its intermediate scratch files."""
    folder = new_path(spark, "step")
    with scope(spark):
        return _write_and_reload(job(), spark, folder)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, rows) for rows in dfs)
    )
