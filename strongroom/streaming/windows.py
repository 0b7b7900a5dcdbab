"""Streaming spend totals per category and currency in 30-minute tumbling event-time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.time import parse_event_time, floor_to_interval
from strongroom.operators.merge import accumulate
from strongroom.schema import PAYMENT_FIELDS, POSITION_COLUMNS, typed_columns
from strongroom.sources.table import TimePartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    make_append_handler,
    batch_name,
    read_payment_stream,
    start_stream,
)

WINDOW_DURATION = timedelta(minutes=30)
EVENT_TIME_TOLERANCE = timedelta(hours=1)

CATEGORY_WINDOWS = TableSpec(
    name="category_windows",
    layer="live",
    columns={
        "window_start": "timestamp_ntz",
        "category": "string",
        "currency": "string",
        "message_count": "bigint",
        "total_amount": "double",
        "suspicious_count": "bigint",
    },
    key=("window_start", "category", "currency"),
    order=("window_start",),
    split=TimePartitioning("window_day", "window_start", daily=True),
)

UNTIMELY_MESSAGES = TableSpec(
    name="untimely_messages",
    layer="live",
    columns=typed_columns(*POSITION_COLUMNS, "msg_time", *PAYMENT_FIELDS),
    key=tuple(POSITION_COLUMNS),
    order=("msg_time",),
    split=TimePartitioning("msg_month", "msg_time"),
)


def is_timely() -> Column:
    """Check that the event time is parseable and within `EVENT_TIME_TOLERANCE` of `msg_time`.

    Checking each message individually, rather than against a watermark, keeps totals independent of
    batch boundaries and prevents one producer's clock skew from marking other messages as late.
    """
    return coalesce(
        F.abs(parse_event_time() - col("msg_time")) <= EVENT_TIME_TOLERANCE, lit(False)
    )


def start_category_windows(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a stream that updates `CATEGORY_WINDOWS`. Windows always accept timely messages."""
    table = warehouse.table(CATEGORY_WINDOWS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accumulate(table, batch_df, batch_name(batch_df, batch_id), "message_count")

    messages_df, checkpoint_path = read_payment_stream(
        topic, warehouse, CATEGORY_WINDOWS
    )
    deltas_df = messages_df.filter(is_timely()).select(
        floor_to_interval(parse_event_time(), WINDOW_DURATION).alias("window_start"),
        "category",
        "currency",
        lit(1).alias("message_count"),
        col("amount").alias("total_amount"),
        col("is_suspicious").cast("int").alias("suspicious_count"),
    )
    return start_stream(deltas_df, process_batch, checkpoint_path, every)


def start_untimely_log(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a stream that appends valid messages failing `is_timely` to `UNTIMELY_MESSAGES`."""
    messages_df, checkpoint_path = read_payment_stream(
        topic, warehouse, UNTIMELY_MESSAGES
    )
    sink = make_append_handler(warehouse.batch_table(UNTIMELY_MESSAGES))
    return start_stream(messages_df.filter(~is_timely()), sink, checkpoint_path, every)
