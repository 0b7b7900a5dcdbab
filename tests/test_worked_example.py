"""Test job output on the synthetic `worked_example` dataset against hand-calculated results."""

import pytest

from tests.support import md5, collect_sorted_rows
from tests.worked_example import LONG_AGO, MONDAY, NEXT_MONDAY, SUNDAY, TUESDAY

EXPECTED = {
    "link_incremental_merge": (
        "transaction_id load_date record_source origin",
        ("T1", SUNDAY, "older", "stored"),
        ("T2", TUESDAY, "cards", "new"),
        ("T3", MONDAY, "cards", "new"),
        ("T4", NEXT_MONDAY, "cards", "new"),
        ("T9", LONG_AGO, "older", "stored"),
    ),
    "hub_upsert_replace": (
        "customer_id record_source outcome",
        ("C1", "cards", "replaced"),
        *((customer, "cards", "inserted") for customer in ("c1", "C2", "C3")),
        *[("C9", "older", "kept")] * 2,
    ),
    "link_upsert_replace": (
        "transaction_id record_source outcome",
        ("T1", "cards", "replaced"),
        ("T2", "cards", "replaced"),
        ("T3", "cards", "inserted"),
        ("T4", "cards", "inserted"),
        *[("T9", "older", "kept")] * 2,
    ),
    "sat_upsert_composite": (
        "customer_hash_key load_date customer_name outcome",
        (md5("C1"), SUNDAY, "Ann", "replaced"),
        (md5("C1"), MONDAY, "Anna", "inserted"),
        (md5("C1"), NEXT_MONDAY, "Old", "kept"),
        (md5("c1"), MONDAY, "Ann", "inserted"),
        (md5("C2"), TUESDAY, "Bob", "inserted"),
        (md5("C3"), NEXT_MONDAY, "Cy", "inserted"),
        *[(md5("C9"), LONG_AGO, "Old", "kept")] * 2,
    ),
    "link_effectivity": (
        "link_hash_key version_no customer_hash_key valid_from valid_to",
        (md5("T1"), 1, md5("C1"), SUNDAY, None),
        (md5("T2"), 1, md5("C1"), TUESDAY, None),
        (md5("T3"), 1, md5("c1"), MONDAY, TUESDAY),
        (md5("T3"), 2, md5("C2"), TUESDAY, None),
        (md5("T4"), 1, md5("C3"), NEXT_MONDAY, None),
    ),
    "hub_record_tracking": (
        "business_key load_date",
        *(
            (key, day)
            for key in ("C1", "A1", "M1")
            for day in (SUNDAY, MONDAY, TUESDAY)
        ),
        *((key, MONDAY) for key in ("c1", "M2")),
        *((key, TUESDAY) for key in ("C2", "A2", "M2")),
        *((key, NEXT_MONDAY) for key in ("C3", "M3")),
    ),
    "transaction_history": (
        "transaction_id version_no status valid_from valid_to is_current",
        ("T1", 1, "pending", SUNDAY, MONDAY, False),
        ("T1", 2, "completed", MONDAY, None, True),
        ("T2", 1, "failed", TUESDAY, None, True),
        ("T3", 1, "completed", MONDAY, None, True),
        ("T4", 1, "completed", NEXT_MONDAY, None, True),
    ),
    "customer_current": (
        "customer_id first_seen customer_name version_load_date version_count",
        ("C1", SUNDAY, "Anna", MONDAY, 2),
        ("c1", MONDAY, "Ann", MONDAY, 1),
        ("C2", TUESDAY, "Bob", TUESDAY, 1),
        ("C3", NEXT_MONDAY, "Cy", NEXT_MONDAY, 1),
    ),
    "customer_change_history": (
        "customer_id version_no customer_name valid_to",
        ("C1", 1, "Ann", MONDAY),
        ("C1", 2, "Anna", TUESDAY),
        ("C1", 3, "Ann", None),
        ("c1", 1, "Ann", None),
        ("C2", 1, "Bob", None),
        ("C3", 1, "Cy", None),
    ),
    "customer_point_in_time": (
        "customer_hash_key snapshot_at sat_load_date",
        *(
            (md5(customer), snapshot_at, MONDAY)
            for customer in ("C1", "c1")
            for snapshot_at in (MONDAY, NEXT_MONDAY)
        ),
        (md5("C2"), NEXT_MONDAY, TUESDAY),
        (md5("C3"), NEXT_MONDAY, NEXT_MONDAY),
    ),
    "customer_same_as_link": (
        "customer_id master_customer_id spelling_count",
        *[("C1", "C1", 2), ("c1", "C1", 2), ("C2", "C2", 1), ("C3", "C3", 1)],
    ),
    "bridge_customer_merchant": (
        "customer_id account_id merchant_id transaction_count first_load_date last_load_date",
        ("C1", "A1", "M1", 2, SUNDAY, TUESDAY),
        ("c1", "A1", "M2", 1, MONDAY, MONDAY),
        ("C3", None, "M3", 1, NEXT_MONDAY, NEXT_MONDAY),
    ),
    "merchant_attribute_history": (
        "merchant_id merchant_name transaction_count is_usual",
        ("M1", "Corner Shop", 2, True),
        ("M2", "Corner Shop", 1, True),
        ("M2", "Grand Shop", 1, False),
        ("M3", "Corner Shop", 1, True),
    ),
    "anomaly_customer_asof": (
        "transaction_id customer_id customer_name anomaly_reason customer_load_date",
        ("T2", "C1", "Anna", "large_failed", MONDAY),
        ("T3", "c1", "Ann", "large_amount", MONDAY),
    ),
    "anomaly_daily_summary": (
        "load_day anomaly_reason total_amount day_share",
        (SUNDAY.date(), "unknown", 10.0, 1.0),
        (MONDAY.date(), "unknown", 10.0, 0.5),
        (MONDAY.date(), "large_amount", 6000.0, 0.5),
        (TUESDAY.date(), "large_failed", 200.0, 1.0),
        (NEXT_MONDAY.date(), "unknown", 300.0, 1.0),
    ),
    "anomaly_rule_backtest": (
        "amount_limit alert_count caught_count alert_precision alert_recall",
        *((limit, 3, 1, 1 / 3, 1.0) for limit in (100, 250)),
        *((limit, 2, 1, 0.5, 1.0) for limit in (500, 1000, 2500, 5000)),
        (10000, 1, 0, 0.0, 0.0),
    ),
    "merchant_chargeback_rates": (
        "merchant_id payment_count fraud_count dispute_rate avg_days_to_dispute",
        *[("M1", 1, 0, 0.0, None), ("M2", 1, 1, 1.0, 1.0), ("M3", 1, 0, 0.0, None)],
    ),
    "spend_cube": (
        "rolled_up status payment_count customer_count total_amount",
        *((level, "completed", 3, 3, 6310.0) for level in (0, 2, 4, 6)),
        *((level, "failed", 1, 1, 200.0) for level in (0, 2, 4, 6)),
        *((level, None, 4, 3, 6510.0) for level in (1, 3, 5, 7)),
    ),
    "status_transitions": (
        "from_status to_status transition_count median_seconds from_share",
        ("pending", "completed", 1, 86400.0, 1.0),
    ),
    "ingest_lag_daily": (
        "load_day row_count unreadable_count late_count median_lag p99_lag",
        (SUNDAY.date(), 1, 0, 0, 0.0, 0.0),
        (MONDAY.date(), 2, 0, 1, 0.0, 7200.0),
        (TUESDAY.date(), 3, 0, 0, 0.0, 0.0),
        (NEXT_MONDAY.date(), 1, 1, 0, None, None),
    ),
    "link_conflict_audit": (
        "transaction_id customer_count account_count merchant_count last_load_date",
        ("T3", 2, 2, 1, TUESDAY),
    ),
    "customer_identity_clusters": (
        "customer_id cluster_id cluster_size",
        *[("C1", "C1", 2), ("c1", "C1", 2), ("C2", "C2", 1), ("C3", "C3", 1)],
    ),
    "fraud_link_distance": (
        "customer_id hops nearest_source_id",
        *[("c1", 0, "c1"), ("C2", 0, "C2"), ("C1", 1, "c1")],
    ),
}


@pytest.mark.parametrize("data", ["worked"])
@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_expected_rows(job, data, result):
    columns, *expected = EXPECTED[job]
    assert sorted(collect_sorted_rows(result, *columns.split()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.job("raw_column_profile", data="worked")
def test_column_profile_reports_counts_and_lengths(result):
    columns = (
        "column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "min_length",
        "max_length",
    )
    profile = {name: stats for name, *stats in collect_sorted_rows(result, *columns)}
    assert len(profile) == 13
    assert profile["customer_name"] == [7, 0, 4, 2, 4]
    assert profile["account_id"] == [7, 1, 2, 2, 2]


@pytest.mark.job("fraud_risk_propagation", data="worked")
def test_risk_propagates_between_source_customers_and_shared_merchant(result):
    # The merchant's risk starts at 0 and becomes 0.85 * (1 - previous risk) on each iteration.
    merchant_risk = 0.85 * (1 - 0.85**10) / 1.85
    reachable_risks = {
        "M2": merchant_risk,
        "c1": (1 - merchant_risk) / 2,
        "C2": (1 - merchant_risk) / 2,
    }
    expected = dict.fromkeys(("C1", "C3", "M1", "M3"), 0) | reachable_risks
    assert dict(collect_sorted_rows(result, "node_id", "risk")) == pytest.approx(
        expected
    )
