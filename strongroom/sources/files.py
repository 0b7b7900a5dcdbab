"""Hadoop file system operations that Spark's readers and writers do not provide."""

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but the local file system does not.
_rename_lock = threading.Lock()


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically in every application."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children, or an empty set if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {
        path.split("/")[-1]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    }


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_atomically(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a file with `content`. Return False if the path already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    with _rename_lock:
        created = not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)
    if not created:
        fs.delete(temp_path, False)
        if not fs.exists(hadoop_path):
            raise OSError(f"could not create {path}")
    return created


def _extract_paths(spark: SparkSession, file_statuses) -> list[str]:
    # Concatenate in the JVM, since one Py4J call per entry would take minutes on a large folder.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_statuses
    )
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )
