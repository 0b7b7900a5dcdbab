WITH guises AS (
    SELECT merchant_id, merchant_name, category, min(load_date) AS first_load_date,
           max(load_date) AS last_load_date, count(DISTINCT transaction_id) AS transaction_count
    FROM raw_transactions
    GROUP BY ALL
)
SELECT *, 1 = row_number() OVER (
    PARTITION BY merchant_id
    ORDER BY transaction_count DESC, first_load_date, merchant_name NULLS FIRST,
             category NULLS FIRST) AS is_usual
FROM guises
