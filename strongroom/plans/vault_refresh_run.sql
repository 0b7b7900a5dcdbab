SELECT 'raw_transactions' AS table_name, 'raw' AS layer, count(*) AS row_count,
       max(load_date) AS latest_load_date, sum(amount) AS amount_sum
FROM raw_transactions
UNION ALL
SELECT 'hub_customer', 'hubs', count(*), max(load_date), NULL FROM $hub_customer_load
UNION ALL
SELECT 'hub_account', 'hubs', count(*), max(load_date), NULL FROM $hub_account_load
UNION ALL
SELECT 'hub_merchant', 'hubs', count(*), max(load_date), NULL FROM $hub_merchant_load
UNION ALL
SELECT 'link_transaction', 'links', count(*), max(load_date), NULL FROM $link_transaction_load
UNION ALL
SELECT 'sat_transaction_details', 'satellites', count(*), max(load_date), sum(amount)
FROM $sat_transaction_details_load
UNION ALL
SELECT 'sat_customer_info', 'satellites', count(*), max(load_date), NULL
FROM $sat_customer_info_load
UNION ALL
SELECT 'anomaly_transactions', 'gold', count(*), max(load_date), sum(amount)
FROM $gold_anomaly_transactions
UNION ALL
SELECT 'spending_by_category', 'gold', count(*), NULL, sum(total_amount)
FROM $gold_spending_by_category
UNION ALL
SELECT 'top_merchants', 'gold', count(*), NULL, sum(total_amount) FROM $gold_top_merchants
