"""Batch jobs for the topic and the raw table that run on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trunc

from strongroom.functions.hashing import null_safe_hash_key
from strongroom.functions.time import (
    day_of,
    in_range,
    timestamp_literal,
    truncate_to_seconds,
)
from strongroom.ingest.messages import decode, encode
from strongroom.ingest.quarantine import (
    QUARANTINE,
    quarantine,
    get_repair_outcomes,
    replay,
)
from strongroom.ingest.raw import (
    RAW,
    TRACEABLE_RAW,
    backfill,
    read_raw,
    deduplicate_raw,
    current_load_date,
    to_raw_rows,
)
from strongroom.ingest.validation import valid_messages
from strongroom.operators.consolidate import is_sealed, seal
from strongroom.schema import HASH_KEYS, PAYMENT_FIELDS, POSITION_COLUMNS
from strongroom.sources.datasets import read_dataset, read_messages
from strongroom.sources.scratch import scratch_path
from strongroom.sources.table import LOAD_MONTH, BatchTable
from strongroom.sources.topic import FolderTopic
from strongroom.sources.warehouse import Warehouse


def import_raw(warehouse: Warehouse, data_dir: str) -> BatchTable:
    """Copy the raw rows from a data directory into a writable raw table."""
    raw = warehouse.batch_table(RAW)
    raw.land(read_raw(warehouse.spark, data_dir), "import")
    return raw


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed payment fields, with nulls for unparseable values."""
    return decode(read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS, *PAYMENT_FIELDS
    )


def message_archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a topic archive's valid messages in one batch, using `msg_time` as the load date."""
    valid = valid_messages(read_messages(spark, data_dir))
    raw = Warehouse.scratch(spark).batch_table(RAW)
    raw.land(to_raw_rows(valid, truncate_to_seconds("msg_time")), "archive")
    return raw.read()


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reason and size."""
    table = Warehouse.scratch(spark).table(QUARANTINE)
    quarantine(table, read_messages(spark, data_dir))
    return table.read().selectExpr(
        *POSITION_COLUMNS,
        "msg_time",
        "reason",
        "bigint(length(msg_value)) as value_bytes",
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, first_replay: datetime = datetime(2025, 7, 13)
) -> DataFrame:
    """Ingest the topic, replay quarantined messages as repairs arrive, and return the outcomes."""
    warehouse = Warehouse.scratch(spark)
    messages = read_messages(spark, data_dir)
    raw = warehouse.batch_table(TRACEABLE_RAW)
    quarantine_table = warehouse.table(QUARANTINE)
    raw.land(
        to_raw_rows(valid_messages(messages), timestamp_literal(current_load_date())),
        "archive",
    )
    quarantine(quarantine_table, messages)
    repairs = read_dataset(spark, data_dir, "message_repairs")
    for until in (first_replay, None):
        replay(
            quarantine_table,
            repairs.filter(in_range("repaired_at", until=until)),
            raw,
            current_load_date(),
        )
    return get_repair_outcomes(quarantine_table.read(), repairs, raw.read())


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish unacknowledged records to a topic and return the published messages."""
    topic = FolderTopic(scratch_path(spark, "topic"))
    topic.publish(encode(read_dataset(spark, data_dir, "unsent_transactions")))
    return topic.read(spark).selectExpr(
        "string(msg_key) msg_key", "string(msg_value) msg_value"
    )


def hash_keys_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hash keys for unvalidated records, mapping null IDs to one placeholder key."""
    keys = (
        null_safe_hash_key(business_key).alias(name)
        for name, business_key in HASH_KEYS.items()
    )
    return read_dataset(spark, data_dir, "unsent_transactions").select(
        *HASH_KEYS.values(), *keys
    )


def raw_backfill(
    spark: SparkSession, data_dir: str, load_date: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Backfill unacknowledged records missing from the raw table and return the inserted rows."""
    raw = import_raw(Warehouse.scratch(spark), data_dir)
    return backfill(
        raw, read_dataset(spark, data_dir, "unsent_transactions"), load_date
    )


def raw_month_read(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 2, 15),
    until: datetime = datetime(2025, 4, 10),
) -> DataFrame:
    """Partition the raw rows by month and read a load date range with partition pruning."""
    raw = import_raw(Warehouse.scratch(spark), data_dir)
    return raw.read(since, until).withColumn(LOAD_MONTH.name, LOAD_MONTH.number())


def raw_month_seal(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2025, 6, 15),
    late_week: date = date(2025, 3, 10),
) -> DataFrame:
    """Load weekly raw batches, compact closed months, and return the rows with a `sealed` flag.

    The week starting on Monday `late_week` arrives after the first seal, along with a redelivery of
    the first batch. A second seal compacts the late data; the redelivery is a no-op.
    """
    raw = Warehouse.scratch(spark).batch_table(RAW)
    source_rows = read_raw(spark, data_dir)
    load_week = trunc(day_of("load_date"), "week")
    on_time_weeks = sorted(
        {
            week_start
            for (week_start,) in source_rows.select(load_week).distinct().collect()
        }
        - {late_week}
    )
    batches = [
        (week_start, f"weekly-{index}")
        for index, week_start in enumerate(on_time_weeks)
    ]
    for batch_group in (batches, [(late_week, "late"), *batches[:1]]):
        for week_start, batch_id in batch_group:
            raw.land(source_rows.filter(load_week == week_start), batch_id)
        seal(raw, now)

    folders = raw.folders()
    sealed_rows, unsealed_rows = (
        raw.read_folders(name for name in folders if is_sealed(name) == sealed).select(
            *RAW.columns,
            LOAD_MONTH.number().alias(LOAD_MONTH.name),
            lit(sealed).alias("sealed"),
        )
        for sealed in (True, False)
    )
    return sealed_rows.union(unsealed_rows)


def raw_replay_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retries and replayed batches from the raw table."""
    return deduplicate_raw(import_raw(Warehouse.scratch(spark), data_dir))
