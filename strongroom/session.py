"""Helpers for creating a Spark session and sharing it between independent jobs."""

import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# No setting affects results. These must be set before the session starts; the first two let
# successive jobs and streams reuse each other's compiled code.
STARTUP_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster or the caller can override. RocksDB keeps days of streaming state
# off the heap.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "strongroom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to `spark-submit`."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def tune_for_streaming(spark: SparkSession) -> SparkSession:
    """Clone a local session with one shuffle partition per core.

    The session is returned unchanged if it is not local or its partition count is already set.
    Spark cannot coalesce streaming state partitions, and its default of 200 produces hundreds of
    files per micro-batch.
    """
    sc = spark.sparkContext
    if (
        not sc.master.startswith("local")
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is not None
    ):
        return spark
    streaming_session = SparkSession(sc, spark._jsparkSession.cloneSession())
    streaming_session.conf.set(SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return streaming_session


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job` on all items concurrently, so small jobs use capacity that large ones leave idle.

    Waits for every job to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def once(job: Callable) -> Callable:
    """Return a thread-safe wrapper that runs `job` on first call and caches its result."""
    cached_job, lock = cache(job), threading.Lock()

    def get_result():
        with lock:
            return cached_job()

    return get_result
