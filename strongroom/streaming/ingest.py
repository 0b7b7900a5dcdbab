"""Streaming ingestion from the topic into the raw table."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.time import timestamp_literal, truncate_to_seconds
from strongroom.ingest.quarantine import quarantine
from strongroom.ingest.raw import current_load_date, to_raw_rows
from strongroom.ingest.validation import valid_messages
from strongroom.sources.table import BatchTable, Table
from strongroom.sources.topic import StartPosition, Topic
from strongroom.streaming.lifecycle import DEFAULT_INTERVAL, batch_name, start_stream

log = logging.getLogger(__name__)


def start_ingest(
    topic: Topic,
    raw_table: BatchTable,
    checkpoint_path: str,
    start_position: StartPosition = "latest",
    *,
    every: timedelta | None = DEFAULT_INTERVAL,
    rejects: Table | None = None,
    date_by_message: bool = False,
) -> StreamingQuery:
    """Decode, validate and hash messages and write each valid one exactly once, without a shuffle.

    Invalid messages are quarantined in `rejects`, if provided. The load date is the batch's write
    time, truncated to seconds. Set `date_by_message` to use `msg_time` when replaying an archive.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if rejects is not None:
            quarantine(rejects, batch_df)
        valid_df = valid_messages(batch_df)
        if valid_df.isEmpty():
            return
        load_date = (
            truncate_to_seconds("msg_time")
            if date_by_message
            else timestamp_literal(current_load_date())
        )
        raw_table.land(to_raw_rows(valid_df, load_date), batch_name(batch_df, batch_id))
        log.info("batch %d has landed in %s", batch_id, raw_table.path)

    raw_table.create()
    return start_stream(
        topic.subscribe(raw_table.spark, start_position, checkpoint_path),
        process_batch,
        checkpoint_path,
        every,
    )
