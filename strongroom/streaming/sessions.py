"""Event-time sessionization of customer spending.

Late messages are always accepted and may merge two sessions, so a watermark can never close one.
State is therefore kept in two logs: customer activity per 30-minute slot, and a session changelog.
Each batch updates only the affected sessions and never reaggregates a session's largest segment,
because a busy customer's session can grow without bound.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.time import parse_event_time, floor_to_interval
from strongroom.operators.joins import prefilter_by_keys, skew_join
from strongroom.operators.pick import last_per_key
from strongroom.schema import typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TimePartitioning, HashPartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    read_payment_stream,
    start_stream,
)
from strongroom.streaming.state import StateLog

# Maximum inactivity gap within a session. Also the slot length, so no slot spans two sessions.
SESSION_GAP = timedelta(minutes=30)

SESSION_ACTIVITY = TableSpec(
    name="session_activity",
    layer="live",
    columns=typed_columns(
        "customer_id",
        "transaction_id",
        slot="timestamp_ntz",
        message_count="bigint",
        max_amount="double",
        revision="bigint",
    ),
    order=("customer_id", "slot"),
    split=TimePartitioning("event_day", "slot", daily=True),
)

SESSION_LOG = TableSpec(
    name="customer_sessions",
    layer="live",
    columns=typed_columns(
        "customer_id",
        session_start="timestamp_ntz",
        session_end="timestamp_ntz",
        message_count="bigint",
        transaction_count="bigint",
        max_amount="double",
        revision="bigint",
    ),
    key=("customer_id", "session_start"),
    order=("customer_id", "session_start"),
    split=HashPartitioning("customer_id"),
)

_SPAN_COLUMNS = ["customer_id", "session_start", "session_end"]
_CORE_COLUMNS = ["core_start", "core_end"]


def current_sessions(log: DataFrame) -> DataFrame:
    """Return current sessions from `SESSION_LOG` rows. A null `session_end` marks a tombstone."""
    return _latest_entries(log).filter(isnotnull("session_end")).drop("revision")


def start_sessions(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a query that appends session changes to `SESSION_LOG`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_log = StateLog.open(warehouse.table(SESSION_ACTIVITY), batch_id)
        session_log = StateLog.open(
            warehouse.table(SESSION_LOG), batch_id, _latest_entries
        )
        new_activity = materialize(_aggregate_slot_activity(batch_df))
        activity_log.add(new_activity)
        existing_sessions = current_sessions(
            session_log.about(new_activity.select("customer_id"))
        )
        segments = materialize(_merge_spans(new_activity, existing_sessions))
        tombstones = segments.filter(
            "not is_new and part_start > session_start"
        ).selectExpr("customer_id", "part_start as session_start")
        session_log.add(
            _aggregate_sessions(segments, activity_log).unionByName(
                tombstones, allowMissingColumns=True
            )
        )

    messages, checkpoint_path = read_payment_stream(topic, warehouse, SESSION_LOG)
    return start_stream(messages, process_batch, checkpoint_path, every)


def _latest_entries(log: DataFrame) -> DataFrame:
    return last_per_key(log, SESSION_LOG.key, ["revision"])


def _aggregate_slot_activity(messages: DataFrame) -> DataFrame:
    events = messages.withColumn("occurred", parse_event_time()).filter(
        isnotnull("occurred")
    )
    slot = floor_to_interval("occurred", SESSION_GAP).alias("slot")
    return events.groupBy("customer_id", slot, "transaction_id").agg(
        F.min("occurred").alias("first_at"),
        F.max("occurred").alias("last_at"),
        count("*").alias("message_count"),
        F.max("amount").alias("max_amount"),
    )


def _merge_spans(new_activity: DataFrame, existing_sessions: DataFrame) -> DataFrame:
    """Assign newly active slots and adjacent existing sessions to merged sessions, as segments.

    A session's core is its existing segment with the most transactions. The window functions see
    at most two rows per customer and slot, regardless of the customer's message volume.
    """
    slots = new_activity.groupBy("customer_id", "slot").agg(
        F.min("first_at").alias("part_start"),
        F.max("last_at").alias("part_end"),
        F.sum("message_count").alias("message_count"),
        F.max("max_amount").alias("max_amount"),
    )
    segments = (
        existing_sessions.withColumnsRenamed(
            {"session_start": "part_start", "session_end": "part_end"}
        )
        .unionByName(slots.drop("slot"), allowMissingColumns=True)
        .withColumn("is_new", isnull("transaction_count"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("part_start", "is_new")
    previous_end = F.max("part_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("part_start") > previous_end + SESSION_GAP, lit(True)
    )
    session_window = Window.partitionBy("customer_id", "session_start")
    core_struct = (
        "struct(transaction_count core_count, part_start core_start, part_end core_end)"
    )
    session_aggs = {
        "session_end": F.max("part_end"),
        "is_touched": F.max("is_new"),
        "core": F.max(expr(f"if(is_new, null, {core_struct})")),
    }
    return (
        segments.withColumn("opening", when(is_session_start, col("part_start")))
        .withColumn("session_start", F.max("opening").over(customer_window))
        .withColumns(
            {name: agg.over(session_window) for name, agg in session_aggs.items()}
        )
        .filter("is_touched")
        .select(*segments.columns, "session_start", "session_end", "core.*")
    )


def _aggregate_sessions(segments: DataFrame, activity_log: StateLog) -> DataFrame:
    """Aggregate segments into per-session metrics."""
    sessions = segments.groupBy(*_SPAN_COLUMNS, "core_count").agg(
        F.sum("message_count").alias("message_count"),
        F.max("max_amount").alias("max_amount"),
    )
    non_core_counts = (
        _transactions_outside_core(segments, activity_log)
        .groupBy(*_SPAN_COLUMNS)
        .count()
    )
    return sessions.join(non_core_counts, _SPAN_COLUMNS, "left").withColumn(
        "transaction_count", zeroifnull("core_count") + zeroifnull("count")
    )


def _transactions_outside_core(
    segments: DataFrame, activity_log: StateLog
) -> DataFrame:
    """Return each session's distinct transactions, excluding those already counted in its core."""
    covered_slots = sequence(
        floor_to_interval("part_start", SESSION_GAP), "part_end", lit(SESSION_GAP)
    )
    slots = segments.filter("is_new or part_start != core_start").select(
        *_SPAN_COLUMNS, *_CORE_COLUMNS, explode(covered_slots).alias("slot")
    )
    activity = activity_log.table.read_folders(
        activity_log.table.folders_holding(slots)
    )
    candidates = materialize(
        skew_join(activity, slots, ["customer_id", "slot"])
        .select(*_SPAN_COLUMNS, *_CORE_COLUMNS, "transaction_id")
        .distinct()
    )
    (since,) = candidates.agg(
        F.min(floor_to_interval("core_start", SESSION_GAP))
    ).first()
    if since is None:
        return candidates
    prior_activity = prefilter_by_keys(
        activity_log.earlier(since), candidates.select("transaction_id")
    ).selectExpr("customer_id as seen_by", "transaction_id as seen", "slot")
    is_same_transaction = expr("seen_by = customer_id and seen = transaction_id")
    is_in_core = col("slot").between(
        floor_to_interval("core_start", SESSION_GAP), col("core_end")
    )
    return candidates.join(
        prior_activity, is_same_transaction & is_in_core, "left_anti"
    )
