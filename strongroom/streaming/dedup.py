"""Streaming deduplication of messages that a producer delivered more than once.

The output table also serves as state. Each batch reads only the daily partitions within
`DEDUP_HORIZON` of its messages, so the amount of data read does not grow with the stream's age.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.time import MICROSECOND
from strongroom.operators.consolidate import compact_periodically
from strongroom.operators.joins import null_safe_semi_join, prefilter_by_keys
from strongroom.operators.merge import revise
from strongroom.operators.pick import first_per_key
from strongroom.schema import PAYMENT_FIELDS, POSITION_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TimePartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    read_payment_stream,
    start_stream,
)

# Messages that match on these fields report the same state of the same transaction.
DEDUP_KEY = ("transaction_id", "event_timestamp", "status", "amount", "is_suspicious")

# Measured on `msg_time`, since producer timestamps may be weeks old or unparseable.
DEDUP_HORIZON = timedelta(hours=72)

DEDUPLICATED_MESSAGES = TableSpec(
    name="deduplicated_messages",
    layer="live",
    columns=typed_columns(*POSITION_COLUMNS, "msg_time", *PAYMENT_FIELDS),
    key=tuple(POSITION_COLUMNS),
    order=("msg_time",),
    split=TimePartitioning("msg_day", "msg_time", daily=True),
)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on `DEDUP_KEY`, keeping the message that the topic received first."""
    return first_per_key(messages, DEDUP_KEY, ["msg_time", *POSITION_COLUMNS])


def start_dedup(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append the first occurrence of each message to `DEDUPLICATED_MESSAGES`.

    If a later duplicate from another partition was processed first, the earlier one replaces it.
    """
    table = warehouse.table(DEDUPLICATED_MESSAGES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        compact_periodically(table, batch_id)
        incoming = materialize(
            deduplicate_messages(batch_df.select(*DEDUPLICATED_MESSAGES.columns))
        )
        min_time, max_time = incoming.agg(F.min("msg_time"), F.max("msg_time")).first()
        if min_time is None:
            return
        candidates = table.read(
            min_time - DEDUP_HORIZON, max_time + DEDUP_HORIZON + MICROSECOND
        )
        existing = materialize(
            null_safe_semi_join(
                prefilter_by_keys(candidates, incoming.select("transaction_id")),
                incoming,
                DEDUP_KEY,
            )
        )
        if existing.isEmpty():
            table.append(incoming)
        else:
            revise(
                table, existing, deduplicate_messages(existing.unionByName(incoming))
            )

    messages, checkpoint_path = read_payment_stream(
        topic, warehouse, DEDUPLICATED_MESSAGES
    )
    return start_stream(messages, process_batch, checkpoint_path, every)
