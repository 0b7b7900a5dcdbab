"""Test the output and timing of streaming queries on small sets of synthetic messages."""

import time
from datetime import timedelta

import pytest

from strongroom.definitions import load_sql_definition
from strongroom.ingest.quarantine import QUARANTINE
from strongroom.ingest.raw import RAW, current_load_date
from strongroom.plans.erasure import erase_customers
from strongroom.schema import RAW_COLUMNS
from strongroom.streaming import alerts, dedup, pending, sessions, totals, windows
from strongroom.streaming.ingest import start_ingest
from strongroom.streaming.state import StateLog
from strongroom.vault.load import load_tables
from strongroom.vault.model import HUB_CUSTOMER, SAT_CUSTOMER
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    make_message,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
    run_sql,
    publish_messages,
)


@pytest.fixture
def deliver(topic, warehouse):
    """Return a helper that publishes messages and runs a stream until it has processed them."""

    def publish_and_process(start_query, *messages):
        publish_messages(topic, *messages)
        start_query(topic, warehouse, every=None).awaitTermination()

    return publish_and_process


@pytest.mark.job("stream_ingest")
@pytest.mark.parametrize("data", ["small", "hostile"])
def test_streaming_ingest_matches_batch_import(data, data_dir, result):
    expected = run_sql(data_dir, load_sql_definition("message_archive_import"))
    assert result.column_names == list(RAW_COLUMNS)
    assert_same_rows(result.drop("load_date"), expected.drop("load_date"))
    load_dates = set(result["load_date"].to_pylist())
    assert 1 <= len(load_dates) <= 3 and not any(
        load_date.microsecond for load_date in load_dates
    )
    assert timedelta() <= current_load_date() - min(load_dates) < timedelta(minutes=20)


def test_ingest_skips_backlog_on_first_start_but_not_on_restart(
    topic, warehouse, tmp_path
):
    raw_table = warehouse.batch_table(RAW)
    for offset in (1, 2, 30):
        publish_messages(topic, make_message(offset, transaction_id=f"T{offset}"))
        start_ingest(
            topic, raw_table, str(tmp_path / "progress"), every=None
        ).awaitTermination()
    assert collect_sorted_rows(raw_table.read(), "transaction_id") == [
        ("T2",),
        ("T30",),
    ]


def test_fully_rejected_batch_leaves_raw_table_empty_with_schema(
    spark, topic, warehouse, tmp_path
):
    raw_table = warehouse.batch_table(RAW)
    quarantine_table = warehouse.table(QUARANTINE)
    publish_messages(topic, make_message(1, amount=-1.0))
    checkpoint_dir = str(tmp_path / "progress")
    start_ingest(
        topic,
        raw_table,
        checkpoint_dir,
        "earliest",
        every=None,
        rejects=quarantine_table,
    ).awaitTermination()
    assert not raw_table.folders() and len(list_data_files(raw_table.path)) == 1
    assert dict(spark.sql(raw_table.view_text()).dtypes) == RAW_COLUMNS
    assert collect_sorted_rows(quarantine_table.read(), "reason") == [("bad_amount",)]


def test_ingest_keeps_running_with_processing_time_trigger(topic, warehouse, tmp_path):
    raw_table = warehouse.batch_table(RAW)
    query = start_ingest(
        topic, raw_table, str(tmp_path / "progress"), every=timedelta(milliseconds=200)
    )
    try:
        for batch_number in (1, 2):
            publish_messages(topic, make_message(batch_number))
            deadline = time.monotonic() + 60
            while (
                len(raw_table.folders()) < batch_number
                and query.isActive
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            assert raw_table.read().count() == batch_number
    finally:
        query.stop()


def test_deduplicates_across_restarts_only_within_horizon(deliver, warehouse):
    def make_duplicate(offset, hours):
        return make_message(offset, at(hours=hours), event_timestamp="unreadable")

    deliver(dedup.start_dedup, make_duplicate(1, 0), make_message(2, at(hours=72)))
    deliver(dedup.start_dedup, make_duplicate(3, 72), make_message(4, at(hours=73)))
    deliver(dedup.start_dedup, make_duplicate(5, 73))
    deduplicated_df = warehouse.read(dedup.DEDUPLICATED_MESSAGES)
    assert collect_sorted_rows(deduplicated_df, "msg_offset") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_message_is_either_counted_in_window_or_logged_as_untimely(deliver, warehouse):
    skews = [-3600, 3600, -3601, 3601]
    messages = [
        make_message(n, event_timestamp=at(seconds=skew).isoformat())
        for n, skew in enumerate(skews)
    ]
    deliver(
        windows.start_category_windows, *messages, make_message(4, event_timestamp="")
    )
    deliver(windows.start_untimely_log)
    window_counts = collect_sorted_rows(
        warehouse.read(windows.CATEGORY_WINDOWS), "window_start", "message_count"
    )
    assert window_counts == [(at(hours=-1), 1), (at(hours=1), 1)]
    untimely_df = warehouse.batch_table(windows.UNTIMELY_MESSAGES).read()
    assert collect_sorted_rows(untimely_df, "msg_offset") == [(2,), (3,), (4,)]


def test_velocity_alert_fires_on_fifth_distinct_transaction(deliver, warehouse):
    def read_alerts():
        return collect_sorted_rows(
            warehouse.read(alerts.VELOCITY_ALERTS), "window_start", "transaction_count"
        )

    duplicates = (
        make_message(offset, transaction_id=f"T{offset % 4}") for offset in range(8)
    )
    deliver(alerts.start_velocity_alerts, *duplicates)
    assert read_alerts() == []
    fifth_transaction = make_message(8, at(minutes=5), transaction_id="T4")
    update = make_message(9, at(minutes=6))
    deliver(alerts.start_velocity_alerts, fifth_transaction, update)
    assert read_alerts() == [(at(), 5)]


def test_message_arriving_weeks_late_merges_two_sessions(deliver, warehouse):
    def read_sessions():
        log_df = warehouse.read(sessions.SESSION_LOG)
        return collect_sorted_rows(sessions.current_sessions(log_df))

    deliver(
        sessions.start_sessions,
        make_message(1),
        make_message(2, at(hours=1), amount=99.0),
    )
    assert len(read_sessions()) == 2
    gap_timestamp = at(minutes=30).isoformat()
    late_message = make_message(
        3, at(weeks=3), transaction_id="T2", event_timestamp=gap_timestamp
    )
    deliver(sessions.start_sessions, late_message)
    assert read_sessions() == [("C1", at(), at(hours=1), 3, 2, 99.0)]


def test_pending_transaction_timeout_uses_message_time(deliver, warehouse):
    def read_outcomes():
        log_df = warehouse.read(pending.OUTCOME_LOG)
        return dict(
            collect_sorted_rows(
                pending.current_outcomes(log_df), "transaction_id", "outcome"
            )
        )

    early_failure = make_message(2, at(hours=24), transaction_id="T2", status="failed")
    deliver(
        pending.start_pending_watch, make_message(1, status="pending"), early_failure
    )
    assert read_outcomes() == {"T1": "open"}
    late_pending = make_message(
        3, at(hours=24, milliseconds=1), transaction_id="T2", status="pending"
    )
    deliver(pending.start_pending_watch, late_pending)
    assert read_outcomes() == {"T1": "timed_out", "T2": "failed"}


def test_totals_retract_corrected_amounts_and_ignore_stale_messages(deliver, warehouse):
    other_message = make_message(2, transaction_id="T2", currency=None)
    deliver(totals.start_merchant_totals, make_message(1), other_message)
    correction = make_message(3, at(hours=1), merchant_id="M2")
    stale_message = make_message(4, at(hours=-1), transaction_id="T2", merchant_id="M3")
    deliver(totals.start_merchant_totals, correction, stale_message)
    totals_df = totals.current_totals(warehouse.read(totals.MERCHANT_TOTALS))
    rows = collect_sorted_rows(totals_df, "merchant_id", "currency", "completed_amount")
    assert rows == [("M1", None, 10), ("M2", "EUR", 10)]


def test_amount_overflow_nulls_only_affected_total_until_corrected(
    spark, deliver, warehouse
):
    def read_totals():
        totals_df = totals.current_totals(warehouse.read(totals.MERCHANT_TOTALS))
        return dict(collect_sorted_rows(totals_df, "merchant_id", "completed_amount"))

    other_messages = [
        make_message(n, transaction_id=f"T{n}", merchant_id=f"M{n}")
        for n in range(2, 60)
    ]
    deliver(totals.start_merchant_totals, make_message(1, amount=1e18), *other_messages)
    assert read_totals() == {"M1": None} | {f"M{n}": 10 for n in range(2, 60)}
    folders_before = set(warehouse.table(totals.MERCHANT_TOTALS).folders())
    deliver(totals.start_merchant_totals, make_message(60, at(hours=1), amount=7.0))
    assert read_totals()["M1"] == 7

    # The correction reads only one state shard and rewrites only one totals shard.
    assert (
        len(folders_before - set(warehouse.table(totals.MERCHANT_TOTALS).folders()))
        == 1
        < len(folders_before)
    )
    state_log = StateLog(warehouse.table(totals.TRANSACTION_STATES), 1)
    input_files = state_log.about(
        make_df(spark, [("T1",)], transaction_id="string")
    ).inputFiles()
    assert len({file.split("/")[-2] for file in input_files}) == 1


def test_dedup_keeps_earliest_messages_from_lagging_partition(deliver, warehouse):
    def make_duplicate(offset, hours, partition):
        return make_message(
            offset, at(hours=hours), partition, event_timestamp="unreadable"
        )

    deliver(dedup.start_dedup, make_duplicate(2, 41, 0), make_duplicate(1, 40, 0))
    assert collect_sorted_rows(
        warehouse.read(dedup.DEDUPLICATED_MESSAGES), "msg_offset"
    ) == [(1,)]
    deliver(
        dedup.start_dedup, make_duplicate(3, 0, 1), make_message(4, at(days=-30), 1)
    )
    assert collect_sorted_rows(
        warehouse.read(dedup.DEDUPLICATED_MESSAGES), "msg_offset"
    ) == [(3,), (4,)]


def test_window_counts_include_messages_from_lagging_partition(deliver, warehouse):
    deliver(
        windows.start_category_windows, make_message(1), make_message(2, at(days=2))
    )
    deliver(windows.start_category_windows, make_message(3, partition=1))
    window_counts = collect_sorted_rows(
        warehouse.read(windows.CATEGORY_WINDOWS), "window_start", "message_count"
    )
    assert window_counts == [(at(), 2), (at(days=2), 1)]


def test_velocity_alerts_include_messages_from_lagging_partition(deliver, warehouse):
    burst = [
        make_message(n, partition=n // 3, transaction_id=f"T{n}") for n in range(6)
    ]
    deliver(alerts.start_velocity_alerts, *burst[:3], make_message(9, at(days=2)))
    deliver(alerts.start_velocity_alerts, *burst[3:])
    alert_rows = collect_sorted_rows(
        warehouse.read(alerts.VELOCITY_ALERTS), "window_start", "transaction_count"
    )
    assert alert_rows == [(at(minutes=-5), 6), (at(), 6)]


def test_running_alert_query_reflects_new_and_erased_customers(spark, topic, warehouse):
    query = alerts.start_anomaly_alerts(topic, warehouse, timedelta(milliseconds=200))

    def publish_and_read_emails(offset):
        publish_messages(topic, make_message(offset, is_suspicious=True))
        query.processAllAvailable()
        alerts_df = warehouse.batch_table(alerts.ANOMALY_ALERTS).read()
        return dict(collect_sorted_rows(alerts_df, "msg_offset", "vault_email"))

    try:
        load_tables(
            warehouse, (HUB_CUSTOMER, SAT_CUSTOMER), make_raw_df(spark, make_raw_row())
        )
        assert publish_and_read_emails(1) == {1: "ann@mail.example"}
        erasure_request_df = make_df(spark, [("C1",)], customer_id="string")
        erase_customers(warehouse.batch_table(RAW), warehouse, erasure_request_df)
        assert publish_and_read_emails(2) == {1: None, 2: None}
    finally:
        query.stop()
