"""Crash recovery tests: each stream must produce the same tables despite a crash after each write."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from strongroom.analytics.payments import read_payments
from strongroom.definitions import load_sql_definition
from strongroom.ingest.raw import RAW, read_raw
from strongroom.learning.fraud import (
    FraudModel,
    latest_per_payer,
    to_observations,
    with_payer_history,
)
from strongroom.operators import consolidate
from strongroom.sources.datasets import read_dataset, read_messages
from strongroom.sources.scratch import scratch_path
from strongroom.sources.topic import FolderTopic, replay_in_stages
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
from strongroom.vault.load import load_tables
from strongroom.vault.model import HUB_CUSTOMER, SAT_CUSTOMER
from strongroom.vault.relations import build_link_overview
from tests.support import assert_same_rows, list_data_files, run_sql

# Split in the middle of a busy hour so that windows, sessions and duplicates span both batches.
BATCH_CUTOFF = datetime(2025, 7, 2, 0, 25)
CRASH_MESSAGE = "staged crash after writing"


class CrashingWarehouse(Warehouse):
    """Warehouse that, when armed, raises after the first call to each write method on each table."""

    armed = False

    def __init__(self, spark):
        super().__init__(spark, scratch_path(spark, "warehouse"))
        self.crashed = set()

    def table(self, spec):
        return self._rig(super().table(spec), "append", "replace")

    def batch_table(self, spec):
        return self._rig(super().batch_table(spec), "land")

    def _rig(self, table, *method_names):
        def write_and_crash(write, *args):
            write(*args)
            if (
                self.armed
                and (crash_point := (table.spec, write.__name__)) not in self.crashed
            ):
                self.crashed.add(crash_point)
                raise RuntimeError(CRASH_MESSAGE)

        for name in method_names:
            setattr(table, name, partial(write_and_crash, getattr(table, name)))
        return table


def run_stream_with_restarts(
    start_query, df, time_column="msg_time", cutoff=BATCH_CUTOFF
) -> Warehouse:
    """Run a stream over two batches, restarting it whenever the second one crashes."""
    spark = df.sparkSession
    warehouse = CrashingWarehouse(spark)
    source = FolderTopic(scratch_path(spark, "source"))

    def try_run_query() -> bool:
        try:
            start_query(source, warehouse, every=None).awaitTermination()
        except StreamingQueryException as exc:
            if CRASH_MESSAGE in str(exc):
                return False
            raise
        return True

    for stage in replay_in_stages(df, time_column, [cutoff], source.path):
        warehouse.armed = stage > 0
        assert any(try_run_query() for _ in range(10))
    assert warehouse.crashed
    return warehouse


def stream_fraud_scoring(spark, data_dir):
    training_df = with_payer_history(to_observations(read_payments(spark, data_dir)))
    model = FraudModel.train(
        training_df, read_dataset(spark, data_dir, "chargebacks"), until=None
    )
    start_query = partial(scoring.start_fraud_scoring, model=model)
    warehouse = run_stream_with_restarts(start_query, read_messages(spark, data_dir))
    scored_df = (
        warehouse.batch_table(scoring.FRAUD_SCORES)
        .read()
        .filter("fraud_score between 0 and 1")
    )
    return latest_per_payer(warehouse.read(scoring.PAYER_HISTORY)).selectExpr(
        "payer", "past.payments + 1 as payments", f"{scored_df.count()}L as scores"
    )


def stream_vault_load(spark, data_dir):
    def start_query(source, warehouse, every):
        raw_table = Warehouse(spark, warehouse.root).batch_table(RAW)
        for file in list_data_files(source.path):
            raw_table.land(spark.read.parquet(str(file)), file.name)
        return start_vault_load(raw_table, warehouse, every)

    raw_df = read_raw(spark, data_dir)
    return build_link_overview(
        run_stream_with_restarts(start_query, raw_df, "load_date", datetime(2025, 4, 1))
    )


def message_archive_import(spark, data_dir):
    def start_query(topic, warehouse, every):
        raw_table = warehouse.batch_table(RAW)
        checkpoint_dir = warehouse.path("progress", "ingest")
        return start_ingest(
            topic,
            raw_table,
            checkpoint_dir,
            "earliest",
            every=every,
            date_by_message=True,
        )

    return (
        run_stream_with_restarts(start_query, read_messages(spark, data_dir))
        .batch_table(RAW)
        .read()
    )


def stream_dedup(spark, data_dir):
    warehouse = run_stream_with_restarts(
        dedup.start_dedup, read_messages(spark, data_dir)
    )
    return warehouse.read(dedup.DEDUPLICATED_MESSAGES).select(*dedup.DEDUP_KEY)


def stream_category_windows(spark, data_dir):
    warehouse = run_stream_with_restarts(
        windows.start_category_windows, read_messages(spark, data_dir)
    )
    return warehouse.read(windows.CATEGORY_WINDOWS)


def stream_anomaly_alerts(spark, data_dir):
    def start_query(topic, warehouse, every):
        if not warehouse.armed:
            load_tables(
                warehouse, (HUB_CUSTOMER, SAT_CUSTOMER), read_raw(spark, data_dir)
            )
        return alerts.start_anomaly_alerts(topic, warehouse, every)

    return (
        run_stream_with_restarts(start_query, read_messages(spark, data_dir))
        .batch_table(alerts.ANOMALY_ALERTS)
        .read()
    )


def stream_velocity_alerts(spark, data_dir):
    warehouse = run_stream_with_restarts(
        alerts.start_velocity_alerts, read_messages(spark, data_dir)
    )
    return warehouse.read(alerts.VELOCITY_ALERTS)


def stream_customer_sessions(spark, data_dir):
    warehouse = run_stream_with_restarts(
        sessions.start_sessions, read_messages(spark, data_dir)
    )
    return sessions.current_sessions(warehouse.read(sessions.SESSION_LOG))


def stream_pending_timeouts(spark, data_dir):
    warehouse = run_stream_with_restarts(
        pending.start_pending_watch, read_messages(spark, data_dir)
    )
    return pending.current_outcomes(warehouse.read(pending.OUTCOME_LOG))


def stream_merchant_totals(spark, data_dir):
    warehouse = run_stream_with_restarts(
        totals.start_merchant_totals, read_messages(spark, data_dir)
    )
    return totals.current_totals(warehouse.read(totals.MERCHANT_TOTALS))


EXPECTED = {
    stream_fraud_scoring: f"""
        SELECT coalesce(nullif(account_id, ''), customer_id) AS payer,
               count(DISTINCT transaction_id) AS payments, sum(count(*)) OVER ()::BIGINT AS scores
        FROM ({load_sql_definition("valid_messages")})
        GROUP BY payer
    """,
    **{
        scenario: load_sql_definition(scenario.__name__)
        for scenario in (
            stream_vault_load,
            message_archive_import,
            stream_dedup,
            stream_category_windows,
            stream_anomaly_alerts,
            stream_velocity_alerts,
            stream_customer_sessions,
            stream_pending_timeouts,
            stream_merchant_totals,
        )
    },
}


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    tests = [test for test in request.session.items if test.module is request.module]
    selected_scenarios = [test.callspec.params["scenario"] for test in tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        # Force compaction so that every attempt also rewrites the tables it appends to.
        patch.setattr(consolidate, "CROWDED_WRITES", 1)
        yield {
            scenario: pool.submit(scenario, spark, data_dirs["hostile"])
            for scenario in selected_scenarios
        }


@pytest.mark.parametrize("scenario", EXPECTED)
def test_crash_recovery_does_not_lose_or_duplicate_rows(outcomes, data_dirs, scenario):
    assert_same_rows(
        outcomes[scenario].result(), run_sql(data_dirs["hostile"], EXPECTED[scenario])
    )
