"""Tests for data quality checks and audits, using synthetic rows with deliberate defects."""

from strongroom.quality import jobs
from strongroom.quality.suites import check_raw
from tests.support import (
    at,
    make_message,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
)


def test_all_raw_checks_run_even_when_some_fail(spark):
    valid_null_row = make_raw_row(status=None, currency=None, customer_country=None)
    invalid_key_row = make_raw_row() | {"account_hash_key": None}
    report = check_raw(
        make_raw_df(
            spark,
            valid_null_row,
            invalid_key_row,
            make_raw_row(amount=1.234, currency="eur"),
        )
    )
    failed_checks = {
        name: row_count for name, row_count in report.failures.items() if row_count
    }
    assert failed_checks == {
        "currency_accepted": 1,
        "amount_two_places": 1,
        "hash_keys_match": 1,
    }
    assert len(report.failures) == 7 and not report.passed


def test_vault_checks_can_be_filtered_by_table(spark, data_dirs):
    results_df = jobs.vault_integrity_tests(spark, data_dirs["tiny"], tables=["hub"])
    assert collect_sorted_rows(results_df, "test_name") == [
        ("hub_has_satellite",),
        ("hub_key_unique",),
    ]


def test_reconciliation_classifies_raw_rows_as_version_conflict_or_duplicate(run_on):
    rows = (
        make_raw_row(),
        make_raw_row(status="failed"),
        make_raw_row(at(hours=1)),
        make_raw_row(),
    )
    report = run_on(jobs.raw_vault_reconciliation, *rows)
    assert collect_sorted_rows(report) == [(at().date(), 4, 40.0, 1, 1, 10.0, 1, 2)]


def test_detects_hashdiff_collision_when_country_is_appended_to_email(run_on):
    shifted_fields = {"customer_email": "ann@mail.exampleNL", "customer_country": None}
    rows = (
        make_raw_row(),
        make_raw_row(),
        make_raw_row(**shifted_fields),
        make_raw_row(customer_id="C2", **shifted_fields),
    )
    collisions = run_on(jobs.hashdiff_collision_audit, *rows)
    assert collect_sorted_rows(collisions, "variant_count", "row_count") == [(2, 3)]


def test_offset_gaps_are_detected_per_partition(run_on):
    messages = [
        make_message(2**40),
        make_message(2**40 + 1),
        make_message(2**40 + 4),
        make_message(7, partition=1),
    ]
    gaps = run_on(jobs.topic_offset_gaps, topic_messages=messages)
    assert collect_sorted_rows(
        gaps, "msg_partition", "first_missing", "missing_count"
    ) == [(0, 2**40 + 2, 2)]


def test_schema_drift_lists_top_level_fields_by_json_type(run_on):
    payloads = [
        b'{"amount": NaN, "Amount": "1", "extra": {"status": []}}',
        b'{"amount": 1',
        b"[{}]",
    ]
    messages = [
        make_message(offset) | {"msg_value": payload}
        for offset, payload in enumerate(payloads)
    ]
    fields = run_on(jobs.message_schema_drift, topic_messages=messages)
    assert collect_sorted_rows(
        fields, "field_name", "json_type", "message_count", "in_schema"
    ) == [
        ("Amount", "string", 1, False),
        ("amount", "number", 1, True),
        ("extra", "object", 1, False),
    ]
