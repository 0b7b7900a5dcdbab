from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import timestamp_micros

from strongroom.functions import hashing, money, rules, text, time
from tests.support import make_df, md5


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], value=data_type)
    return df.select(expression).toArrow()[0].to_pylist()


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_hash_key_does_not_normalize_input(spark):
    ids = ["C1", "c1", " C1", "", "Çé😀", None]
    assert evaluate_expression(spark, hashing.hash_key("value"), ids) == [
        md5(value) for value in ids
    ]


def test_null_safe_hash_key_treats_null_as_unknown(spark):
    cases = {None: md5("UNKNOWN"), "UNKNOWN": md5("UNKNOWN"), "": md5("")}
    assert_maps(spark, hashing.null_safe_hash_key("value"), cases)


def test_hashdiff_distinguishes_column_boundaries_only_with_separator(spark):
    df = make_df(
        spark, [("ab", "c"), ("a", "bc"), (None, "abc")], a="string", b="string"
    )
    without_separator, with_separator = df.select(
        hashing.hashdiff("a", "b"), hashing.hashdiff("a", "b", separator="|")
    ).toArrow()
    assert without_separator.to_pylist() == [md5("abc")] * 3
    assert with_separator.to_pylist() == [md5("ab|c"), md5("a|bc"), md5("|abc")]


def test_to_cents_uses_decimal_half_up_rounding(spark):
    cases = {2.675: Decimal("2.68"), 1.005: Decimal("1.01"), 0.004: Decimal("0.00")}
    assert_maps(spark, money.to_cents("value"), cases, "double")


def test_format_amount_avoids_scientific_notation(spark):
    cases = {
        100.0: "100.00",
        12345678.9: "12345678.90",
        1e-9: "0.00",
        1e40: f"{10**40}.00",
    }
    assert_maps(spark, money.format_amount("value"), {**cases, None: None}, "double")


def test_parse_event_time_is_strict_and_ignores_session_timezone(spark):
    valid = [
        "2025-03-09T02:30:00",
        "2024-02-29T23:59:59.5",
        "1969-12-31T00:00:00.000001",
    ]
    invalid = ["", "2025-02-29T00:00:00", "2025-03-01", "2025-03-01T12:00:00Z", None]
    invalid += ["2025-03-01T12:00:60", "2025-03-01T12:00:00\n", "٢٠٢٥-03-01T12:00:00"]
    cases = {value: datetime.fromisoformat(value) for value in valid} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, time.parse_event_time("value"), cases)


def test_floor_to_interval_rounds_down_before_and_after_epoch(spark):
    cases = {
        datetime(2025, 3, 9, 2, 59, 59, 999999): datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 30),
    }
    assert_maps(
        spark,
        time.floor_to_interval("value", timedelta(minutes=30)),
        cases,
        "timestamp_ntz",
    )


def test_timestamp_in_dst_gap_round_trips(spark):
    dst_gap_times = [datetime(2025, 3, 9, 2, 30)]
    round_trip = time.to_utc_ntz(timestamp_micros(time.to_epoch_micros("value")))
    assert (
        evaluate_expression(spark, round_trip, dst_gap_times, "timestamp_ntz")
        == dst_gap_times
    )


def test_trimmed_lower_only_trims_spaces_and_lowercases_ascii(spark):
    assert_maps(
        spark, text.trimmed_lower("value"), {" A b ": "a b", "\tÄB": "\tÄb", None: None}
    )


def test_anomaly_thresholds_are_exclusive_and_first_matching_rule_applies(spark):
    cases = {
        (5000.01, "failed", True): "large_amount",
        (5000.0, "failed", True): "large_failed",
        (5000.0, "completed", True): "flagged_by_system",
        (5000.0, "completed", False): "unknown",
        (100.0, "failed", False): "unknown",
        (200.0, "FAILED", False): "unknown",
        (200.0, None, False): "unknown",
    }
    df = make_df(
        spark, list(cases), amount="double", status="string", is_suspicious="boolean"
    )
    results = df.select(rules.anomaly_reason(), rules.is_anomaly()).collect()
    assert results == [(reason, reason != "unknown") for reason in cases.values()]
