"""Run NumPy and Arrow code on the executors over size-bounded batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextvars import Context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from strongroom.llm.tables import sanitize_text
from strongroom.llm.words import prefix_sums
from strongroom.sources import files
from strongroom.sources.scratch import scratch_path

# Intermediate arrays can take up to 30 times the memory of the input text.
BATCH_BYTES = 4 << 20

# Spark defaults to 64 MB per batch, and the JVM and Python each hold several off-heap copies.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFunction = Callable[[pa.Array], Mapping[str, object]]

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_applications: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors of the application."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _shipped_applications or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        # Write outside any scratch scope, since an executor may be replaced after the scope exits.
        path = files.qualify_path(
            spark, f"{Context().run(scratch_path, spark, 'library')}.zip"
        )
        files.create_atomically(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)


def map_text_batches(
    df: DataFrame,
    batch_fn: TextBatchFunction,
    schema: str,
    text_column: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text_column` with the `schema` columns computed by `batch_fn`, without a shuffle.

    `batch_fn` receives complete, non-null texts and returns an array or list per output column.
    Each task calls its own copy on about `size` bytes of text at a time. Also sets the session's
    Arrow batch size limit if none is configured.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    passthrough_fields = [field for field in df.schema if field.name != text_column]
    new_fields = StructType.fromDDL(schema).fields
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in new_fields}

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, text_column, size):
                result = batch_fn(chunk[text_column])
                yield pa.record_batch(
                    {field.name: chunk[field.name] for field in passthrough_fields}
                    | {
                        name: pa.array(result[name], dtype)
                        for name, dtype in arrow_types.items()
                    }
                )
        # Python workers are reused, so release unused memory for the next task.
        pa.default_memory_pool().release_unused()

    sanitized = df.withColumn(text_column, sanitize_text(text_column))
    return sanitized.mapInArrow(
        process_partition, StructType(passthrough_fields + new_fields)
    )


def aggregate_text_batches(
    docs: DataFrame, aggregate_fn: TextBatchFunction, schema: str
) -> DataFrame:
    """Like `map_text_batches`, but a batch may yield any number of rows, such as partial counts."""
    return map_text_batches(docs.select("text"), aggregate_fn, schema)


def _split_batch(
    batch: pa.RecordBatch, text_column: str, size: int
) -> Iterator[pa.RecordBatch]:
    chunk_ids = (
        prefix_sums(pc.binary_length(batch[text_column]).to_numpy())[:-1] // size
    )
    _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, lengths)
