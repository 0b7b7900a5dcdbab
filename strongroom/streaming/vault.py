"""Continuous vault loading from batches committed to the raw table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.sources.table import BatchTable
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import DEFAULT_INTERVAL, start_stream
from strongroom.vault.load import load_vault


def start_vault_load(
    raw_table: BatchTable,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start a stream that merges committed raw batches into the hubs, link and satellites.

    The stream tracks table versions rather than data files, so it never reads uncommitted writes
    or treats a rewritten monthly partition as new data.
    """
    processed_batches_path = warehouse.path("progress", "vault_batches")

    def process_batch(new_versions_df: DataFrame, batch_id: int) -> None:
        raw_table.hand_over_news(
            processed_batches_path, lambda df: load_vault(warehouse, df)
        )

    raw_table.create()
    versions_df = warehouse.spark.readStream.text(raw_table.versions.pointers)
    return start_stream(
        versions_df, process_batch, warehouse.path("progress", "vault"), every
    )
