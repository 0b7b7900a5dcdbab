"""The raw table: every accepted payment record with its hash keys and load timestamp."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from strongroom.functions.hashing import hash_key
from strongroom.functions.time import in_range, timestamp_literal
from strongroom.ingest.validation import filter_valid_records
from strongroom.operators.joins import (
    prefilter_by_keys,
    null_safe_anti_join,
    null_safe_join,
)
from strongroom.operators.pick import first_per_key
from strongroom.schema import (
    HASH_KEYS,
    PAYMENT_FIELDS,
    POSITION_COLUMNS,
    RAW_COLUMNS,
    to_ddl,
)
from strongroom.sources import files
from strongroom.sources.datasets import dataset_path
from strongroom.sources.scratch import materialize, scratch_scope
from strongroom.sources.table import (
    BATCH_COLUMNS,
    LOAD_MONTH,
    BatchTable,
    TableSpec,
    group_by_partition,
)
from strongroom.sources.warehouse import Warehouse

RAW = TableSpec(
    name="raw_transactions",
    layer="landing",
    columns=RAW_COLUMNS,
    order=("load_date", "transaction_hash_key"),
    split=LOAD_MONTH,
)

# The raw table with topic position columns, for tracing a row back to its source message.
TRACEABLE_RAW = replace(RAW, columns={**RAW_COLUMNS, **POSITION_COLUMNS})

# A task whose rows span all load dates writes a file to every partition folder. Above this many
# partitions, range-partition the rows by time first to limit the number of small files.
FOLDERS_PER_TASK = 24


def current_load_date() -> datetime:
    """Return the current time as a `load_date`: naive UTC, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def to_raw_rows(records: DataFrame, load_date: Column) -> DataFrame:
    """Add the four hash keys and `load_date` to valid records."""
    keys = {name: hash_key(business_key) for name, business_key in HASH_KEYS.items()}
    return records.withColumns({**keys, "load_date": load_date})


def read_raw_at(
    spark: SparkSession, location: str, since: datetime | None = None
) -> DataFrame:
    """Read raw rows from a batch table (committed batches only) or a plain Parquet export."""
    table = BatchTable(spark, location, RAW)
    if files.exists(spark, table.versions.pointers):
        return table.read(since)
    df = spark.read.schema(to_ddl(RAW_COLUMNS)).parquet(location)
    return df.select(*RAW_COLUMNS).filter(in_range("load_date", since))


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table from a data directory."""
    return read_raw_at(spark, dataset_path(data_dir, RAW.name))


def open_withdrawn_table(warehouse: Warehouse, raw: BatchTable) -> BatchTable:
    """Open the table that stores rows withdrawn from a raw table."""
    return warehouse.batch_table(replace(raw.spec, name="withdrawn_transactions"))


def backfill(raw: BatchTable, records: DataFrame, load_date: datetime) -> DataFrame:
    """Append the distinct valid records missing from the raw table and return the inserted rows.

    A record already exists if a stored row matches it on every payment field.
    """
    fields = list(PAYMENT_FIELDS)
    candidates = filter_valid_records(records).select(*fields)
    existing = prefilter_by_keys(
        raw.read(), candidates.select("transaction_id")
    ).select(*fields)
    missing = null_safe_join(
        candidates.distinct(), existing.distinct(), fields, "left_anti"
    )
    new_rows = materialize(
        to_raw_rows(missing, timestamp_literal(load_date)).select(*RAW_COLUMNS)
    )
    if not new_rows.isEmpty():
        raw.append(new_rows.withColumns(dict.fromkeys(POSITION_COLUMNS, lit(None))))
    return new_rows


def deduplicate_raw(raw: BatchTable) -> DataFrame:
    """Deduplicate the table on all raw columns except `load_date`, keeping the earliest row.

    Returns the remaining rows, each with its count of dropped duplicates in `copies_removed`.
    """
    folders = raw.folders()
    dedup_columns = [name for name in RAW_COLUMNS if name != "load_date"]
    deduplicated = materialize(
        first_per_key(
            raw.read_folders(folders),
            dedup_columns,
            ["load_date"],
            copies_removed=count("*") - 1,
        )
    )
    needs_repartition = len(group_by_partition(folders)) > FOLDERS_PER_TASK
    raw.replace(
        (
            deduplicated.repartitionByRange(*raw.spec.order)
            if needs_repartition
            else deduplicated
        ),
        folders,
    )
    return deduplicated.drop(*BATCH_COLUMNS)


@scratch_scope()
def move_rows(
    raw: BatchTable, target: BatchTable, folders: list[str], chosen: Column
) -> None:
    """Move rows in `folders` that match `chosen`, a load date and source predicate, to `target`.

    Rows are deleted from `raw` only after they are written to `target`. If a run fails in between,
    the next run identifies the copied rows by their batch and does not write them again.
    """
    source_rows = raw.read_folders(folders)
    rows_to_move = source_rows.filter(chosen)
    if rows_to_move.isEmpty():
        return
    if target_folders := target.folders_holding(rows_to_move):
        join_keys = [*BATCH_COLUMNS, "load_date", "record_source"]
        copied_batches = materialize(
            target.read_folders(target_folders).select(*join_keys).distinct()
        )
        rows_to_move = null_safe_anti_join(rows_to_move, copied_batches, join_keys)
    target.replace(rows_to_move, folders=[])
    raw.replace(source_rows.filter(~chosen.eqNullSafe(True)), folders)
