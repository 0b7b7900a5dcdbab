"""Streaming fraud scoring against each payer's payment history.

A payer's latest history row summarizes all of their payments so far. Each scored transaction is
also stored, so its updates and duplicates are scored against the same history as its first message
and are not counted as new payments.

Payments are timestamped by event time, as in training. History is built in topic arrival order,
so scores do not depend on batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.time import parse_event_time
from strongroom.learning.fraud import (
    OBSERVATION_COLUMNS,
    HISTORY_TYPE,
    FraudModel,
    latest_per_payer,
    to_observations,
    with_payer_history,
)
from strongroom.operators.joins import skew_join
from strongroom.operators.pick import first_per_key
from strongroom.schema import POSITION_COLUMNS, typed_columns
from strongroom.sources.scratch import materialize
from strongroom.sources.table import TimePartitioning, HashPartitioning, TableSpec
from strongroom.sources.topic import Topic
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming.lifecycle import (
    DEFAULT_INTERVAL,
    make_append_handler,
    read_payment_stream,
    start_stream,
)
from strongroom.streaming.state import StateLog

_ARRIVAL_ORDER = ("msg_time", *POSITION_COLUMNS)
_OUTPUT_COLUMNS = (*POSITION_COLUMNS, "msg_time", "account_id", "amount")
_KEY = ["payer", "transaction_id"]

PAYER_HISTORY = TableSpec(
    name="payer_history",
    layer="live",
    columns={**OBSERVATION_COLUMNS, "past": HISTORY_TYPE, "revision": "bigint"},
    key=("payer",),
    order=("payer",),
    split=HashPartitioning("payer"),
)

SCORED_TRANSACTIONS = TableSpec(
    name="scored_transactions",
    layer="live",
    columns=PAYER_HISTORY.columns,
    order=("transaction_id",),
    split=HashPartitioning("transaction_id"),
)

FRAUD_SCORES = TableSpec(
    name="fraud_scores",
    layer="live",
    columns=typed_columns(*_OUTPUT_COLUMNS, "transaction_id", fraud_score="double"),
    key=tuple(POSITION_COLUMNS),
    order=("msg_time",),
    split=TimePartitioning("msg_month", "msg_time"),
)


def is_seeded(warehouse: Warehouse) -> bool:
    """Return whether the payer history has been initialized."""
    return bool(warehouse.table(PAYER_HISTORY).folders())


def seed_history(warehouse: Warehouse, historical_payments: DataFrame) -> None:
    """Seed the history, if uninitialized, with pre-stream payments from `with_payer_history`."""
    if not is_seeded(warehouse):
        seed = historical_payments.withColumn("revision", lit(-1))
        warehouse.store(SCORED_TRANSACTIONS, seed)
        warehouse.store(PAYER_HISTORY, latest_per_payer(seed))


def start_fraud_scoring(
    topic: Topic,
    warehouse: Warehouse,
    model: FraudModel,
    every: timedelta | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append a score for each valid message to `FRAUD_SCORES`."""
    append_batch = make_append_handler(warehouse.batch_table(FRAUD_SCORES))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_log = StateLog.open(
            warehouse.table(PAYER_HISTORY), batch_id, latest_per_payer
        )
        scored_log = StateLog.open(warehouse.table(SCORED_TRANSACTIONS), batch_id)
        payments = batch_df.withColumn(
            "paid_at", coalesce(parse_event_time(), "msg_time")
        )
        observations = materialize(to_observations(payments, *_OUTPUT_COLUMNS))
        if observations.isEmpty():
            return

        already_scored = materialize(
            scored_log.about(observations.select("transaction_id")).select(
                *_KEY, "past"
            )
        )
        payer_state = latest_per_payer(
            history_log.about(observations.select("payer")).drop("revision")
        )
        new_transactions = first_per_key(observations, _KEY, _ARRIVAL_ORDER).join(
            already_scored, _KEY, "left_anti"
        )
        new_with_history = with_payer_history(
            new_transactions, payer_state, _ARRIVAL_ORDER
        )
        histories = (
            new_with_history.select(*already_scored.columns)
            .union(already_scored)
            .distinct()
        )

        append_batch(model.score(skew_join(observations, histories, _KEY)), batch_id)
        scored_log.add(new_with_history)
        history_log.add(latest_per_payer(new_with_history))

    messages, checkpoint_path = read_payment_stream(topic, warehouse, FRAUD_SCORES)
    return start_stream(messages, process_batch, checkpoint_path, every)
