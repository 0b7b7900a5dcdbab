"""Match pending transactions to their outcomes and time out those that remain unresolved.

Status reports and the outcome log are partitioned by day. Each batch reads only recent partitions
and evaluates only the transactions that appear in the batch or time out during it.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.rules import has_status
from strongroom.functions.time import timestamp_literal
from strongroom.operators.joins import prefilter_by_keys, skew_join
from strongroom.operators.pick import first_per_key
from strongroom.schema import typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TimePartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    read_payment_stream,
    start_stream,
)
from strongroom.streaming.state import StateLog

PENDING_TIMEOUT = timedelta(hours=24)

_KEY = ["transaction_id"]
_REPORT_COLUMNS = ("transaction_id", "status", "msg_time")

STATUS_REPORTS = TableSpec(
    name="status_reports",
    layer="live",
    columns=typed_columns(*_REPORT_COLUMNS, revision="bigint"),
    order=("transaction_id",),
    split=TimePartitioning("msg_day", "msg_time", daily=True),
)

OUTCOME_LOG = TableSpec(
    name="pending_outcomes",
    layer="live",
    columns=typed_columns(
        "transaction_id",
        pending_at="timestamp_ntz",
        outcome="string",
        answered_at="timestamp_ntz",
        revision="bigint",
    ),
    key=("transaction_id",),
    order=("pending_at",),
    split=TimePartitioning("pending_day", "pending_at", daily=True),
)


def current_outcomes(log: DataFrame) -> DataFrame:
    """Return the latest outcome for each transaction's first pending message."""
    with_age = log.withColumn("age", -col("revision")).drop("revision")
    return first_per_key(with_age, _KEY, ["pending_at", "age"]).drop("age")


def outcomes_at(pending: DataFrame, reports: DataFrame, as_of: datetime) -> DataFrame:
    """Return the outcome at `as_of` of transactions that became pending at `pending_at`.

    Messages can arrive out of order, so a terminal status counts if it falls within
    `PENDING_TIMEOUT` before or after the pending message.
    """
    terminal_reports = reports.filter(col("status").isin("completed", "failed"))
    within_timeout = (
        skew_join(terminal_reports, pending, _KEY)
        .filter(F.abs(col("msg_time") - col("pending_at")) <= PENDING_TIMEOUT)
        .selectExpr(*_KEY, "status", "msg_time as answered_at")
    )
    earliest_reports = first_per_key(within_timeout, _KEY, ["answered_at", "status"])
    default_outcome = when(
        col("pending_at") < timestamp_literal(as_of - PENDING_TIMEOUT), "timed_out"
    ).otherwise("open")
    return pending.join(earliest_reports, _KEY, "left").select(
        *_KEY,
        "pending_at",
        coalesce("status", default_outcome).alias("outcome"),
        "answered_at"
    )


def start_pending_watch(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a query that updates `OUTCOME_LOG`. Timeouts use `msg_time`, not processing time."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report_log = StateLog.open(warehouse.table(STATUS_REPORTS), batch_id)
        outcome_log = StateLog.open(warehouse.table(OUTCOME_LOG), batch_id)
        new_reports = materialize(batch_df.select(*_REPORT_COLUMNS))
        min_time, max_time = new_reports.agg(
            F.min("msg_time"), F.max("msg_time")
        ).first()
        if min_time is None:
            return
        previous_as_of = report_log.reached() or min_time
        as_of = max(previous_as_of, max_time)

        new_pending = new_reports.filter(has_status("pending")).selectExpr(
            *_KEY, "msg_time as pending_at"
        )
        affected = prefilter_by_keys(
            outcome_log.earlier(since=min_time - PENDING_TIMEOUT),
            new_reports.select(*_KEY),
        )
        expiring = current_outcomes(
            outcome_log.earlier(
                previous_as_of - PENDING_TIMEOUT, as_of - PENDING_TIMEOUT
            )
        )
        pending = materialize(
            new_pending.unionByName(affected.select(*new_pending.columns))
            .unionByName(
                expiring.filter("outcome = 'open'").select(*new_pending.columns)
            )
            .groupBy(*_KEY)
            .agg(F.min("pending_at").alias("pending_at"))
        )
        recent_reports = report_log.earlier(
            since=min(previous_as_of, min_time) - 2 * PENDING_TIMEOUT
        ).select(*_REPORT_COLUMNS)
        relevant_reports = prefilter_by_keys(
            recent_reports, pending.select(*_KEY)
        ).unionByName(new_reports)
        outcome_log.add(outcomes_at(pending, relevant_reports, as_of))
        report_log.add(new_reports)

    messages, checkpoint_path = read_payment_stream(topic, warehouse, OUTCOME_LOG)
    return start_stream(messages, process_batch, checkpoint_path, every)
