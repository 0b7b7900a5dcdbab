"""Shared streaming helpers: source setup, query startup and an idempotent sink.

No stream uses a watermark. A topic partition can lag arbitrarily far behind the others, and a
watermark would silently drop its messages. Each batch is merged into stored tables instead.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.time import format_interval
from strongroom.ingest.validation import valid_messages
from strongroom.operators.consolidate import compact_periodically
from strongroom.session import tune_for_streaming
from strongroom.sources.scratch import scratch_scope
from strongroom.sources.table import BatchTable, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse

DEFAULT_INTERVAL = timedelta(seconds=10)

BatchHandler = Callable[[DataFrame, int], None]


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query with trigger interval `every`; if None, stop once caught up.

    A batch is committed after `handler` returns, so the last batch may be replayed after a crash.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(handler)
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=format_interval(every))
    return writer.start(checkpointLocation=checkpoint_path)


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across replays and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id:09d}"


def read_payment_stream(
    topic: Topic, warehouse: Warehouse, output_spec: TableSpec
) -> tuple[DataFrame, str]:
    """Return a stream of all valid topic messages and the checkpoint path for `output_spec`."""
    checkpoint_path = warehouse.path("progress", output_spec.name)
    messages = topic.subscribe(
        tune_for_streaming(warehouse.spark), "earliest", checkpoint_path
    )
    return valid_messages(messages), checkpoint_path


def make_append_handler(table: BatchTable) -> BatchHandler:
    """Return a handler that appends each batch to `table` exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.land(batch_df, batch_name(batch_df, batch_id))
        compact_periodically(table, batch_id)

    return append_batch
