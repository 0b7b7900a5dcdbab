"""Scratch space on shared storage, so intermediate results survive executor loss.

All data is stored in a uniquely named folder that this module creates under `spark.checkpoint.dir`
and that is deleted when the application exits. Nothing outside that folder is ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources import files

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "scope", default=None
)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active `transient_shuffles` blocks and the setting to restore.
_cleanups: dict[SparkSession, tuple[int, str | None]] = {}
_cleanups_lock = threading.Lock()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strongroom-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    with _application_folders_lock:
        shared_root = _shared_folder(spark)
        if shared_root not in _application_folders:
            folder = f"{shared_root.rstrip('/')}/strongroom-{uuid.uuid4().hex}"
            fs, hadoop_path = files.get_fs_and_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[shared_root] = folder
        return _application_folders[shared_root]


def scratch_path(spark: SparkSession, label: str = "rows") -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    path = f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    if (allocated_paths := _scope.get()) is not None:
        allocated_paths.append((spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch paths on exit, so long-running jobs do not leak storage."""
    allocated_paths: list[tuple[SparkSession, str]] = []
    token = _scope.set(allocated_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for spark, path in allocated_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes.

    Otherwise they remain until the query plan is garbage collected, which may take half an hour.
    The setting is session-wide and is restored when the last thread exits such a block.
    """
    with _cleanups_lock:
        ref_count, original_value = _cleanups.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_KEY, None),
        )
        spark.conf.set(SHUFFLE_CLEANUP_KEY, True)
        _cleanups[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _cleanups_lock:
            ref_count, original_value = _cleanups.pop(spark)
            if ref_count > 1:
                _cleanups[spark] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(SHUFFLE_CLEANUP_KEY)
            else:
                spark.conf.set(SHUFFLE_CLEANUP_KEY, original_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    It is written as Parquet rather than checkpointed, so downstream reads get column pruning,
    filter pushdown and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
