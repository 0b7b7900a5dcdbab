"""Boundary tests for the risk rules, using synthetic rows on either side of each threshold."""

from strongroom.risk import jobs
from tests.support import at, payments, collect_sorted_rows


def after(seconds, **overrides):
    return {"event_timestamp": at(seconds=seconds).isoformat(), **overrides}


def test_detects_duplicate_charges_within_two_minutes(run_on):
    charges = payments(after(0), after(120), after(240.5))
    duplicates_df = run_on(jobs.duplicate_charges, *charges, *charges)
    assert collect_sorted_rows(duplicates_df, "transaction_id", "gap_seconds") == [
        ("T1", 120.0)
    ]


def test_country_hops_normalize_country_codes_and_skip_blanks(run_on):
    countries = enumerate(["NL", " nl", "", "de"])
    rows = payments(
        *(after(600 * i, customer_country=country) for i, country in countries)
    )
    assert collect_sorted_rows(run_on(jobs.country_hops, *rows)) == [
        ("T3", "T1", "C1", "NL", "DE", 1200.0)
    ]


def test_any_non_failed_status_resets_consecutive_failures(run_on):
    statuses = ["failed"] * 3 + [None, "completed"] + ["failed"] * 3 + ["completed"]
    attempts = payments(
        *(after(600 * i, status=status) for i, status in enumerate(statuses))
    )
    runs_df = run_on(jobs.card_testing_runs, *attempts)
    assert collect_sorted_rows(runs_df, "transaction_id", "run_start") == [
        ("T8", at(seconds=3000))
    ]


def test_velocity_window_includes_start_and_excludes_current_timestamp(run_on):
    history = payments(after(0), after(0, merchant_id="M2"), after(3600), after(86401))
    velocity_df = run_on(jobs.payment_velocity, *history)
    assert collect_sorted_rows(
        velocity_df, "transaction_id", "count_1h", "merchants_24h", "amount_30d"
    ) == [
        ("T0", 0, 0, 0),
        ("T1", 0, 0, 0),
        ("T2", 2, 2, 20),
        ("T3", 0, 1, 30),
    ]


def test_outliers_exceed_median_by_more_than_ten_deviations(run_on):
    amounts = [9.0, 9.0, 10.0, 10.0, 10.0, 11.0, 11.0, 20.0, 20.5]
    history = payments(*({"amount": amount, "currency": None} for amount in amounts))
    outliers_df = run_on(jobs.customer_amount_outliers, *history)
    assert collect_sorted_rows(outliers_df) == [
        ("T8", "C1", None, 20.5, 10.0, 1.0, 10.5)
    ]


def test_flags_spike_when_failure_rate_more_than_triples(run_on):
    def make_day(merchant, day_offset, failed, total):
        statuses = ["failed"] * failed + ["completed"] * (total - failed)
        return [
            after(86400 * day_offset, merchant_id=merchant, status=status)
            for status in statuses
        ]

    rows = (
        make_day("M1", 0, 2, 12)
        + make_day("M1", 28, 5, 10)
        + make_day("M2", 0, 2, 12)
        + make_day("M2", 28, 5, 9)
    )
    spikes_df = run_on(jobs.merchant_failure_spikes, *payments(*rows)).filter(
        "is_spike"
    )
    assert collect_sorted_rows(spikes_df, "merchant_id", "baseline_count") == [
        ("M2", 12)
    ]


def test_name_matching_detects_typo_at_end_of_long_name(run_on):
    prefix = "Name " * 600
    names = {"C1": f"{prefix}ab", "C2": f" {prefix.upper()}A", "C3": f"{prefix}xyz"}
    rows = payments(
        *(
            {"customer_id": customer_id, "customer_name": names[customer_id]}
            for customer_id in names
        )
    )
    assert collect_sorted_rows(run_on(jobs.customer_name_matches, *rows)) == [
        ("C1", "C2", "NL", 1)
    ]
