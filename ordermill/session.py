"""Spark session configuration and concurrent execution of independent Spark actions."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles hundreds of classes that the next load or micro-batch can reuse. The library adds no jars to a
    # session, so per-session class loaders are unnecessary, and each one would recompile everything.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}
MIN_CLUSTER_SLOTS = 200

_conf_override_counts: Counter = Counter()
_conf_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("ordermill").config(
        map=SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set("spark.sql.shuffle.partitions", task_slots(spark))
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override Spark defaults while any thread is inside this context. Explicitly configured values are preserved."""
    with _conf_override_lock:
        override_keys = [
            key
            for key in settings
            if _conf_override_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in override_keys:
            _conf_override_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _conf_override_lock:
            for key in override_keys:
                _conf_override_counts[spark, key] -= 1
                if not _conf_override_counts[spark, key]:
                    del _conf_override_counts[spark, key]
                    spark.conf.unset(key)


def pickle_module_by_value(module_name: str) -> None:
    """Serialise a module's functions with the tasks that call them, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_slots(spark: SparkSession) -> int:
    """Return the target parallelism. Clusters get a minimum because their executors may not have started yet."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, MIN_CLUSTER_SLOTS)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results. An error is raised only after all finish."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
