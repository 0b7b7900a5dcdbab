import pytest

from strongroom.marts.anomalies import owned_anomalies
from strongroom.marts.incremental import refresh_category_mart
from strongroom.vault.load import load_tables
from strongroom.vault.model import LINK_TRANSACTION, SAT_TRANSACTION
from tests.support import (
    at,
    get_physical_plan,
    make_raw_df,
    make_raw_row,
    collect_sorted_rows,
)


@pytest.mark.parametrize("data", ["tiny"])
@pytest.mark.parametrize(
    ("job", "amount"),
    [
        ("gold_anomaly_transactions", "amount"),
        ("gold_spending_by_category", "total_amount"),
        ("gold_top_merchants", "total_amount"),
    ],
)
def test_marts_are_sorted_by_amount_descending(job, amount, data, result):
    amounts = result[amount].to_pylist()
    assert len(amounts) > 1 and amounts == sorted(amounts, reverse=True)


def test_anomaly_predicate_is_pushed_down_to_satellite_scan(spark, warehouse):
    specs = (LINK_TRANSACTION, SAT_TRANSACTION)
    load_tables(warehouse, specs, make_raw_df(spark, make_raw_row()))
    plan = get_physical_plan(owned_anomalies(*map(warehouse.read, specs)))
    pushed_filters = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert any("GreaterThan(amount,5000.0)" in line for line in pushed_filters)


def test_category_mart_does_not_double_count_replays_or_late_duplicates(
    spark, warehouse
):
    def refresh_and_collect(*rows):
        mart_df = refresh_category_mart(warehouse, make_raw_df(spark, *rows))
        return collect_sorted_rows(
            mart_df, "category", "transaction_count", "total_amount", "versions_added"
        )

    second_row = make_raw_row(
        at(days=1), transaction_id="T2", category=None, amount=5.0
    )
    assert refresh_and_collect(make_raw_row(category=None), second_row) == [
        (None, 2, 15.0, 2)
    ]
    assert refresh_and_collect(second_row) == [(None, 2, 15.0, 0)]
    assert refresh_and_collect(second_row | {"load_date": at(days=-40)}) == [
        (None, 2, 15.0, 0)
    ]
