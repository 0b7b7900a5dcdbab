SELECT strftime(load_date, '%Y%m')::INT AS load_month, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_count, count(*) FILTER (trim(text, ' ') = '') AS blank_count,
       count(DISTINCT text) AS distinct_count, min(length(text)) AS min_length,
       max(length(text)) AS max_length
FROM raw_transactions UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    transaction_id, customer_id, account_id, merchant_id, currency, status, merchant_name, category,
    customer_name, customer_email, customer_country, event_timestamp, record_source))
GROUP BY ALL
