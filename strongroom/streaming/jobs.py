"""Entry points that run the streaming jobs over archived rows in a data directory.

Rows are replayed in time-ordered stages. After each stage, the query resumes from its checkpoint,
processes the available data and stops, as a scheduled run would.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strongroom.analytics.payments import read_payments
from strongroom.functions.time import in_range
from strongroom.ingest.raw import RAW, read_raw
from strongroom.learning.fraud import FraudModel, to_observations, with_payer_history
from strongroom.sources.datasets import read_dataset, read_messages
from strongroom.sources.scratch import scratch_path
from strongroom.sources.topic import (
    FolderTopic,
    replay_in_stages,
    compute_stage_boundaries,
)
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import (
    alerts,
    dedup,
    pending,
    scoring,
    sessions,
    totals,
    windows,
)
from strongroom.streaming.ingest import start_ingest
from strongroom.streaming.vault import start_vault_load
from strongroom.vault.jobs import build_scratch_warehouse
from strongroom.vault.model import HUB_CUSTOMER, SAT_CUSTOMER
from strongroom.vault.relations import build_link_overview

STAGES = 3


def replay_topic(
    spark: SparkSession,
    data_dir: str,
    *start_fns: Callable[..., StreamingQuery],
    warehouse: Warehouse | None = None,
) -> Warehouse:
    """Replay the topic through the given `start_*` functions and return the output warehouse."""
    warehouse = warehouse or Warehouse.scratch(spark)
    topic = FolderTopic(scratch_path(spark, "topic"))
    messages = read_messages(spark, data_dir)
    for _ in replay_in_stages(
        messages,
        "msg_time",
        compute_stage_boundaries(messages, "msg_time", STAGES),
        topic.path,
    ):
        for query in [start_fn(topic, warehouse, every=None) for start_fn in start_fns]:
            query.awaitTermination()
    return warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic from the earliest offset into an empty raw table and return its rows."""

    def start_raw_ingest(
        topic: FolderTopic, warehouse: Warehouse, every: None
    ) -> StreamingQuery:
        raw_table = warehouse.batch_table(RAW)
        checkpoint_path = warehouse.path("progress", "ingest")
        return start_ingest(topic, raw_table, checkpoint_path, "earliest", every=every)

    return replay_topic(spark, data_dir, start_raw_ingest).batch_table(RAW).read()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated transaction states from the topic."""
    warehouse = replay_topic(spark, data_dir, dedup.start_dedup)
    return warehouse.read(dedup.DEDUPLICATED_MESSAGES).select(*dedup.DEDUP_KEY)


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return half-hourly spending from on-time messages, logging the rest to a separate table."""
    start_fns = (windows.start_category_windows, windows.start_untimely_log)
    return replay_topic(spark, data_dir, *start_fns).read(windows.CATEGORY_WINDOWS)


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each anomalous message, enriched with vault customer data."""
    warehouse = build_scratch_warehouse(spark, data_dir, HUB_CUSTOMER, SAT_CUSTOMER)
    replay_topic(spark, data_dir, alerts.start_anomaly_alerts, warehouse=warehouse)
    return warehouse.batch_table(alerts.ANOMALY_ALERTS).read()


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-minute windows in which an account made five or more transactions."""
    return replay_topic(spark, data_dir, alerts.start_velocity_alerts).read(
        alerts.VELOCITY_ALERTS
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sessions, split on inactivity gaps longer than 30 minutes."""
    warehouse = replay_topic(spark, data_dir, sessions.start_sessions)
    return sessions.current_sessions(warehouse.read(sessions.SESSION_LOG))


def stream_pending_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending transaction's outcome: completed, failed, timed out or still open."""
    warehouse = replay_topic(spark, data_dir, pending.start_pending_watch)
    return pending.current_outcomes(warehouse.read(pending.OUTCOME_LOG))


def stream_merchant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per merchant and currency, using the latest state of each transaction."""
    warehouse = replay_topic(spark, data_dir, totals.start_merchant_totals)
    return totals.current_totals(warehouse.read(totals.MERCHANT_TOTALS))


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model on data known before the first message, then score the topic."""
    historical_payments = with_payer_history(
        to_observations(read_payments(spark, data_dir))
    )
    chargebacks = read_dataset(spark, data_dir, "chargebacks")
    (topic_start,) = read_messages(spark, data_dir).agg({"msg_time": "min"}).first()
    model_path = scratch_path(spark, "fraud-model")
    FraudModel.train(historical_payments, chargebacks, topic_start).save(model_path)
    model = FraudModel.load(spark, model_path)

    def start_scoring(
        topic: FolderTopic, warehouse: Warehouse, every: None
    ) -> StreamingQuery:
        scoring.seed_history(warehouse, historical_payments)
        return scoring.start_fraud_scoring(topic, warehouse, model, every)

    return (
        replay_topic(spark, data_dir, start_scoring)
        .batch_table(scoring.FRAUD_SCORES)
        .read()
    )


def stream_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load an empty vault from the raw table and return an overview of each link."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    raw_table = warehouse.batch_table(RAW)
    for since, until in pairwise(
        [None, *compute_stage_boundaries(raw_df, "load_date", STAGES), None]
    ):
        raw_table.append(raw_df.filter(in_range("load_date", since, until)))
        start_vault_load(raw_table, warehouse, every=None).awaitTermination()
    return build_link_overview(warehouse)
