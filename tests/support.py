"""Helpers for building test data and comparing results. All customers and payments are synthetic."""

import hashlib
import io
import json
import math
import time
import uuid
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from strongroom.schema import HASH_KEYS, MESSAGE_COLUMNS, RAW_COLUMNS, to_ddl
from strongroom.sources.datasets import DATASETS

START = datetime(2025, 3, 1, 12)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**offset) -> datetime:
    return START + timedelta(**offset)


def md5(text):
    return None if text is None else hashlib.md5(text.encode()).hexdigest()


def make_record(**changes) -> dict:
    return {
        "transaction_id": "T1",
        "customer_id": "C1",
        "account_id": "A1",
        "merchant_id": "M1",
        "amount": 10.0,
        "currency": "EUR",
        "status": "completed",
        "merchant_name": "Corner Shop",
        "category": "dining",
        "is_suspicious": False,
        "customer_name": "Ann Example",
        "customer_email": "ann@mail.example",
        "customer_country": "NL",
        "event_timestamp": START.isoformat(),
        "record_source": "cards",
    } | changes


def make_raw_row(load_date=START, **changes) -> dict:
    record = make_record(**{"event_timestamp": load_date.isoformat()} | changes)
    hash_keys = {name: md5(record[source]) for name, source in HASH_KEYS.items()}
    return hash_keys | record | {"load_date": load_date}


def payments(*changes: dict) -> list[dict]:
    """Build one raw row per dict of field overrides, with transaction IDs T0, T1 and so on."""
    return [
        make_raw_row(transaction_id=f"T{i}", **overrides)
        for i, overrides in enumerate(changes)
    ]


def make_message(offset, time=START, partition=0, **changes) -> dict:
    record = make_record(**{"event_timestamp": time.isoformat()} | changes)
    return {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": time,
        "msg_key": str(record["transaction_id"]).encode(),
        "msg_value": json.dumps(record).encode(),
    }


def make_arrow_table(rows, columns) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, **columns):
    return spark.createDataFrame(
        make_arrow_table(rows, columns), StructType.fromDDL(to_ddl(columns))
    )


def make_raw_df(spark, *rows):
    return make_df(spark, rows, **RAW_COLUMNS)


def publish_messages(topic, *messages) -> None:
    """Write messages to the topic atomically, so a running stream never reads a partial file."""
    Path(topic.path).mkdir(exist_ok=True)
    temp_file = Path(topic.path, "_draft")
    pq.write_table(make_arrow_table(messages, MESSAGE_COLUMNS), temp_file)
    temp_file.rename(temp_file.with_name(f"{uuid.uuid4()}.parquet"))


def write_datasets(data_dir, **tables) -> str:
    """Write each dataset as Parquet and return the directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, columns in DATASETS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, statement, **extra_tables) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def query_single_row(data_dir, statement, **extra_tables) -> tuple:
    """Run a query that must produce exactly one row and return that row as a tuple."""
    (row,) = collect_sorted_rows(run_sql(data_dir, statement, **extra_tables))
    return row


def _sort_key(row):
    """Sort by non-float values first, so floating-point error in sums cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(table, *columns) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*column_values, strict=True), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    left, right = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert left == right, f"columns {left} instead of {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, left, right)), f"{left} instead of {right}"


def get_physical_plan(df) -> str:
    """Return the formatted physical plan, including operator details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffles(df) -> int:
    return get_physical_plan(df).count(") Exchange")


def measure_shuffle_bytes(spark, action) -> int:
    """Run `action` and return the total shuffle bytes written by its Spark jobs."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def count_input_rows(spark, action) -> int:
    """Run `action` and return the number of rows its Spark jobs read from files."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark, action) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [status_store.lastStageAttempt(stage_id) for stage_id in tracked_stage_ids]


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition, with AQE off to prevent coalescing."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        ]
    return max(partition_sizes) / sum(partition_sizes)


def list_data_files(path) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def list_shuffle_files(spark) -> set[Path]:
    """Return the shuffle files on disk for a local-mode Spark application."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        file
        for root in disk_manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*.data")
    }


def find_leaked_shuffle_files(spark, baseline_files: set[Path]) -> set[Path]:
    """Return shuffle files not in `baseline_files`, waiting up to 5 seconds for pending cleanup."""
    deadline = time.monotonic() + 5
    while (
        leaked_files := list_shuffle_files(spark) - baseline_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leaked_files
