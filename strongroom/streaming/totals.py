"""Streaming merchant totals that count each transaction once, in its latest state.

A streaming aggregation cannot retract earlier updates. Each micro-batch therefore looks up the
states it supersedes and applies the delta between the new and previous states to the totals.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.money import CENTS_SUM_TYPE, as_money, to_cents
from strongroom.functions.rules import has_status
from strongroom.operators.merge import accumulate
from strongroom.operators.pick import last_per_key
from strongroom.schema import POSITION_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import HashPartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    batch_name,
    read_payment_stream,
    start_stream,
)
from strongroom.streaming.state import StateLog

_RECENCY_ORDER = ("msg_time", *POSITION_COLUMNS)
_STATE_COLUMNS = (
    "transaction_id",
    *_RECENCY_ORDER,
    "merchant_id",
    "currency",
    "status",
    "amount",
)
_METRIC_COLUMNS = {
    "transaction_count": "bigint",
    "pending_count": "bigint",
    "failed_count": "bigint",
    "completed_cents": CENTS_SUM_TYPE,
}

TRANSACTION_STATES = TableSpec(
    name="transaction_states",
    layer="live",
    columns=typed_columns(*_STATE_COLUMNS, revision="bigint"),
    key=("transaction_id",),
    order=("transaction_id",),
    split=HashPartitioning("transaction_id"),
)

MERCHANT_TOTALS = TableSpec(
    name="merchant_totals",
    layer="live",
    columns=typed_columns("merchant_id", "currency", **_METRIC_COLUMNS),
    key=("merchant_id", "currency"),
    order=("merchant_id", "currency"),
    split=HashPartitioning("merchant_id"),
)


def current_totals(totals_df: DataFrame) -> DataFrame:
    """Convert the cents in `MERCHANT_TOTALS` rows to `completed_amount` (null on overflow)."""
    amount = as_money("completed_cents")
    return totals_df.withColumn("completed_amount", amount).drop("completed_cents")


def start_merchant_totals(
    topic: Topic, warehouse: Warehouse, every: timedelta | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start a stream that updates `MERCHANT_TOTALS`. Messages may arrive out of order."""
    totals_table = warehouse.table(MERCHANT_TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_log = StateLog.open(
            warehouse.table(TRANSACTION_STATES), batch_id, _get_latest_states
        )
        updates_df = materialize(_get_latest_states(batch_df.select(*_STATE_COLUMNS)))
        if not totals_table.has_landed(batch_key := batch_name(batch_df, batch_id)):
            ids_df = updates_df.select("transaction_id")
            stored_df = _get_latest_states(
                state_log.about(ids_df).select(*_STATE_COLUMNS)
            )
            previous_df = materialize(
                stored_df.join(ids_df, "transaction_id", "left_semi")
            )
            additions_df = _compute_deltas(
                _get_latest_states(previous_df.unionByName(updates_df)), 1
            )
            accumulate(
                totals_table,
                additions_df.union(_compute_deltas(previous_df, -1)),
                batch_key,
                "transaction_count",
            )
        state_log.add(updates_df)

    messages_df, checkpoint_path = read_payment_stream(
        topic, warehouse, MERCHANT_TOTALS
    )
    return start_stream(messages_df, process_batch, checkpoint_path, every)


def _get_latest_states(states: DataFrame) -> DataFrame:
    return last_per_key(states, TRANSACTION_STATES.key, _RECENCY_ORDER)


def _compute_deltas(states: DataFrame, sign: int) -> DataFrame:
    return states.select(
        *MERCHANT_TOTALS.key,
        lit(sign).alias("transaction_count"),
        when(has_status("pending"), sign).otherwise(0).alias("pending_count"),
        when(has_status("failed"), sign).otherwise(0).alias("failed_count"),
        when(has_status("completed"), to_cents() * sign)
        .otherwise(0)
        .alias("completed_cents"),
    )
