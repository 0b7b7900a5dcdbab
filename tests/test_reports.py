"""Tests for payment reports, using synthetic rows and hand-calculated expected results."""

from datetime import date
from decimal import Decimal

from strongroom.analytics import jobs
from tests.support import at, md5, payments, make_raw_row, collect_sorted_rows


def test_late_arriving_event_does_not_overwrite_latest_status(run_on):
    late_row = make_raw_row(
        at(days=9), status="pending", event_timestamp=at(hours=-1).isoformat()
    )
    current_payments = run_on(jobs.transaction_current, make_raw_row(), late_row)
    (payment,) = collect_sorted_rows(
        current_payments, "status", "paid_at", "updated_at"
    )
    assert payment == ("completed", at(hours=-1), at())


def test_saturday_payment_uses_corrected_friday_fx_rate(run_on):
    friday = date(2025, 2, 28)
    saturday = date(2025, 3, 1)
    monday = date(2025, 3, 3)
    rates = [(friday, "USD", 0.9, at()), (friday, "USD", 0.5, at(days=5))]
    rates += [(saturday, "USD", None, at()), (monday, "USD", 2.0, at())]
    rows = payments({"currency": "USD"}, {"currency": "EUR"}, {"currency": "CHF"})
    report = run_on(jobs.category_spend_eur, *rows, fx_rates=rates * 2)
    assert collect_sorted_rows(report) == [(202503, "dining", 3, 1, 15.0)]


def test_payment_with_multiple_chargebacks_is_reversed_once(run_on):
    chargebacks = [(1, "T0", "faulty", at(days=2)), (2, "T0", "fraud", at(days=5))]
    rows = payments({"amount": 1.005}, {"amount": 2.0}, {"status": "failed"})
    settlements = run_on(jobs.merchant_daily_settlement, *rows, chargebacks=chargebacks)
    assert collect_sorted_rows(settlements, "booking_day", "net_amount", "balance") == [
        (date(2025, 3, 1), Decimal("3.01"), Decimal("3.01")),
        (date(2025, 3, 3), Decimal("-1.01"), Decimal("2.00")),
    ]


def test_reversal_after_period_close_produces_restatement(run_on):
    reversal = make_raw_row(at(days=40), status="failed")
    report = run_on(jobs.category_spend_restatement, make_raw_row(), reversal)
    assert collect_sorted_rows(report) == [("dining", "EUR", 1, 0, 10, 0, -10)]


def test_audit_sample_size_rounds_up_per_stratum(run_on):
    sample = run_on(jobs.audit_sample, *payments(*[{}] * 51, {"category": None}))
    first_id, second_id, *_ = sorted((f"T{i}" for i in range(51)), key=md5)
    weights = dict(collect_sorted_rows(sample, "transaction_id", "weight"))
    assert weights == {first_id: 25.5, second_id: 25.5, "T51": 1.0}


def test_market_share_denominator_includes_merchants_outside_top_n(run_on):
    rows = payments(*({"merchant_id": merchant_id} for merchant_id in "hgfedcba"))
    top_merchants = run_on(jobs.top_merchants_per_category, *rows)
    assert collect_sorted_rows(
        top_merchants, "merchant_rank", "merchant_id", "market_share"
    ) == [(rank, merchant_id, 1 / 8) for rank, merchant_id in enumerate("abcde", 1)]


def test_equal_spending_gets_equal_scores(run_on):
    spend_by_customer = {"A": 1.0, "B": 2.0, "C": 2.0, "D": 2.0, "E": 9.0}
    rows = payments(
        *(
            {"customer_id": customer_id, "amount": amount}
            for customer_id, amount in spend_by_customer.items()
        )
    )
    scores = collect_sorted_rows(
        run_on(jobs.customer_value_scores, *rows), "customer_id", "spend_score"
    )
    assert dict(scores) == {"A": 1, "B": 2, "C": 2, "D": 2, "E": 5}


def test_cohort_retention_counts_reactivated_customers(run_on):
    rows = payments({}, {"customer_id": "C2"}, {"load_date": at(days=70)})
    assert collect_sorted_rows(run_on(jobs.cohort_retention, *rows)) == [
        (202503, 0, 2, 2, 1.0),
        (202503, 2, 2, 1, 0.5),
    ]


def test_recurring_payments_require_majority_of_intervals_to_be_monthly(run_on):
    days_by_amount = {5.0: (0, 26, 61), 6.0: (0, 30, 66)}
    overrides = (
        {"amount": amount, "load_date": at(days=day)}
        for amount in days_by_amount
        for day in days_by_amount[amount]
    )
    report = run_on(jobs.recurring_payments, *payments(*overrides))
    assert collect_sorted_rows(report, "amount", "payment_count", "monthly_gaps") == [
        (5.0, 3, 2)
    ]
