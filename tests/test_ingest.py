"""Tests for message handling and the raw table. All records, including invalid ones, are synthetic."""

import json
import math
from datetime import datetime

import pytest

from strongroom.ingest.messages import decode, encode
from strongroom.ingest.quarantine import QUARANTINE, quarantine
from strongroom.ingest.raw import RAW, backfill, read_raw_at, deduplicate_raw
from strongroom.ingest.validation import filter_rejected_messages, valid_messages
from strongroom.schema import MESSAGE_COLUMNS, PAYMENT_FIELDS
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    md5,
    make_message,
    make_raw_df,
    make_raw_row,
    make_record,
    collect_sorted_rows,
    run_sql,
)

EDGE_CASE_RECORDS = [
    make_record(
        customer_name='Zoë "Z"\n\t\\ 😀\u2028', merchant_name=',"amount":"NaN"'
    ),
    make_record(amount=float("nan")),
    make_record(amount=-float("inf")),
    make_record(amount=1.23456789e17, status=""),
    dict.fromkeys(PAYMENT_FIELDS),
]


def make_messages_df(spark, *payloads):
    rows = [
        make_message(offset) | {"msg_value": payload}
        for offset, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, **MESSAGE_COLUMNS)


def make_json_payload(**overrides) -> bytes:
    return json.dumps(make_record(**overrides)).encode()


def test_encode_decode_round_trip(spark):
    records_df = make_df(spark, EDGE_CASE_RECORDS, **PAYMENT_FIELDS)
    assert_same_rows(decode(encode(records_df)).select(*PAYMENT_FIELDS), records_df)


@pytest.mark.job("publish_transactions")
@pytest.mark.parametrize("data", ["small", "hostile"])
def test_published_messages_round_trip_through_stdlib_json(data, data_dir, result):
    parsed = [json.loads(payload) for payload in result["msg_value"].to_pylist()]
    assert all(list(record) == list(PAYMENT_FIELDS) for record in parsed)
    assert [record["transaction_id"] for record in parsed] == result[
        "msg_key"
    ].to_pylist()
    expected = run_sql(data_dir, "FROM unsent_transactions")
    assert_same_rows(type(expected).from_pylist(parsed, expected.schema), expected)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = make_json_payload(
        amount="12.5", is_suspicious=1, customer_id=42, status=True, extra={"a": [1]}
    )
    decoded = (
        decode(make_messages_df(spark, payload))
        .select(*PAYMENT_FIELDS)
        .first()
        .asDict()
    )
    assert decoded == make_record(
        amount=None, is_suspicious=None, customer_id="42", status="true"
    )


def test_messages_are_valid_or_rejected_with_first_failed_rule(spark):
    expected_reasons = {
        None: "malformed",
        b"": "malformed",
        b"\xff\xfe": "malformed",
        b"[1]": "malformed",
        make_json_payload()[:-1]: "malformed",
        b"{}": "missing_transaction_id",
        make_json_payload(customer_id=None, amount=-1): "missing_customer_id",
        make_json_payload(merchant_id=None): "missing_merchant_id",
        make_json_payload(amount="5"): "missing_amount",
        make_json_payload(amount=0): "bad_amount",
        make_json_payload(amount=math.nan): "bad_amount",
        make_json_payload(amount=math.inf): "bad_amount",
    }
    valid_payload = make_json_payload(
        customer_id="", account_id=None, is_suspicious=None
    )
    messages_df = make_messages_df(spark, *expected_reasons, valid_payload)
    assert (
        dict(
            collect_sorted_rows(
                filter_rejected_messages(messages_df), "msg_value", "reason"
            )
        )
        == expected_reasons
    )
    assert collect_sorted_rows(
        valid_messages(messages_df), "customer_id", "is_suspicious"
    ) == [("", False)]


def test_quarantine_preserves_raw_bytes_and_is_idempotent(spark, warehouse):
    table = warehouse.table(QUARANTINE)
    quarantine(table, make_messages_df(spark, b"\xff", make_json_payload()))
    quarantine(table, make_messages_df(spark, b"\xff", make_json_payload(), b"\xff"))
    assert collect_sorted_rows(table.read(), "msg_offset", "msg_key", "msg_value") == [
        (0, b"T1", b"\xff"),
        (2, b"T1", b"\xff"),
    ]


def test_backfill_appends_only_missing_records_and_is_idempotent(spark, warehouse):
    raw_table = warehouse.batch_table(RAW)
    raw_table.append(make_raw_df(spark, make_raw_row(account_id=None)))
    files_before = list_data_files(raw_table.path)
    existing = make_record(account_id=None, is_suspicious=None)
    update = make_record(status="failed")
    records_df = make_df(
        spark, [existing, update, update, make_record(amount=0.0)], **PAYMENT_FIELDS
    )

    added_df = backfill(raw_table, records_df, datetime(2025, 7, 1))
    assert collect_sorted_rows(added_df, "transaction_hash_key", "status") == [
        (md5("T1"), "failed")
    ]
    assert backfill(raw_table, records_df, datetime(2025, 7, 2)).isEmpty()
    assert raw_table.read().count() == 2
    assert files_before < list_data_files(raw_table.path)


def test_deduplication_keeps_earliest_record_across_months_and_batches(
    spark, warehouse
):
    raw_table = warehouse.batch_table(RAW)
    original = make_raw_row()
    raw_table.append(
        make_raw_df(spark, original, original, make_raw_row(status="failed"))
    )
    raw_table.append(make_raw_df(spark, original | {"load_date": at(days=40)}))

    removed_counts = collect_sorted_rows(
        deduplicate_raw(raw_table), "status", "copies_removed"
    )
    assert removed_counts == [("completed", 2), ("failed", 0)]
    assert_same_rows(
        raw_table.read(), make_raw_df(spark, original, make_raw_row(status="failed"))
    )


def test_reads_raw_rows_from_plain_parquet_export(spark, tmp_path):
    make_raw_df(spark, make_raw_row(), make_raw_row(at(days=1))).write.parquet(
        str(tmp_path / "export")
    )
    recent_df = read_raw_at(spark, str(tmp_path / "export"), since=at(days=1))
    assert collect_sorted_rows(recent_df, "load_date") == [(at(days=1),)]
