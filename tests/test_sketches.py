"""Compare sketch-based estimates with exact results."""

import pytest

from strongroom.definitions import load_sql_definition
from tests.support import (
    assert_same_rows,
    query_single_row,
    collect_sorted_rows,
    run_sql,
)

pytestmark = pytest.mark.parametrize("data", ["medium", "hostile"])


@pytest.mark.job("approx_active_customers")
def test_distinct_customer_estimates_are_within_tolerance(data, data_dir, result):
    comparison_sql = """
        WITH dated AS (
            SELECT merchant_id, customer_id, unnest(['day', 'month', 'all']) AS grain,
                   unnest([load_date, date_trunc('month', load_date), NULL])::DATE AS period_start
            FROM raw_transactions
        ), exact AS (
            SELECT (merchant_id, grain, period_start) AS period, count(*) AS exact_rows,
                   count(DISTINCT customer_id) AS customers
            FROM dated GROUP BY ALL
        ), errors AS (
            SELECT *, abs(customer_estimate - customers) AS error
            FROM exact FULL JOIN result ON period = (merchant_id, grain, period_start)
        )
        SELECT bool_and(row_count IS NOT DISTINCT FROM exact_rows AND customer_estimate >= 1),
               bool_and(error <= greatest(0.15 * customers, 3)),
               avg((error <= greatest(0.05 * customers, 1))::INT) >= 0.99
        FROM errors GROUP BY grain
    """
    assert (
        collect_sorted_rows(run_sql(data_dir, comparison_sql, result=result))
        == [(True, True, True)] * 3
    )


@pytest.mark.job("approx_amount_quantiles")
def test_quantiles_are_observed_amounts_within_rank_tolerance(data, data_dir, result):
    amounts_by_group = {}
    versions = run_sql(data_dir, load_sql_definition("sat_transaction_details_load"))
    for *group, amount in collect_sorted_rows(
        versions, "category", "currency", "amount"
    ):
        amounts_by_group.setdefault(tuple(group), []).append(amount)
    assert len(result) == len(amounts_by_group)
    for category, currency, size, *estimates in collect_sorted_rows(result):
        sorted_amounts = sorted(amounts_by_group[category, currency])
        assert size == len(sorted_amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99, 0.999), estimates, strict=True):
            min_rank = sorted_amounts.index(estimate) + 1
            tolerance = 0.0005 * size + 1
            assert (
                min_rank - tolerance
                <= quantile * size
                <= min_rank + sorted_amounts.count(estimate) - 1 + tolerance
            )


@pytest.mark.job("approx_heavy_keys")
def test_heavy_hitters_match_exact_counts_above_threshold(data, data_dir, result):
    expected_sql = """
        WITH keys AS (
            SELECT unnest(['customer', 'account', 'merchant']) AS key_type,
                   unnest([customer_id, account_id, merchant_id]) AS key_value
            FROM raw_transactions
        )
        SELECT *, count(*) AS row_estimate, (SELECT count(*) FROM raw_transactions) AS total_rows
        FROM keys WHERE key_value IS NOT NULL
        GROUP BY key_type, key_value HAVING row_estimate >= 0.005 * total_rows
    """
    assert_same_rows(result, run_sql(data_dir, expected_sql))


@pytest.mark.job("approx_known_transactions")
def test_known_transactions_have_no_false_negatives_and_few_false_positives(
    data, data_dir, result
):
    messages_sql = load_sql_definition("valid_messages")
    expected = run_sql(
        data_dir,
        f"SELECT msg_partition, msg_offset, transaction_id FROM ({messages_sql})",
    )
    assert_same_rows(result.drop("maybe_known"), expected)
    accuracy_sql = """
        WITH answers AS (
            SELECT DISTINCT transaction_id, maybe_known,
                   transaction_id IN (SELECT transaction_id FROM raw_transactions) AS known
            FROM result
        )
        SELECT bool_and(maybe_known) FILTER (known), avg(maybe_known::INT) FILTER (NOT known)
        FROM answers
    """
    no_false_negatives, false_positive_rate = query_single_row(
        data_dir, accuracy_sql, result=result
    )
    assert no_false_negatives and false_positive_rate <= 0.01
