SELECT transaction_id, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT account_id) AS account_count, count(DISTINCT merchant_id) AS merchant_count,
       min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM raw_transactions
GROUP BY transaction_id
HAVING greatest(customer_count, account_count, merchant_count) > 1
