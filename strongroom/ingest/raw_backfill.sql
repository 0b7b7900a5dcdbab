WITH missing AS (
    SELECT * REPLACE (coalesce(is_suspicious, false) AS is_suspicious)
    FROM unsent_transactions
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
      AND isfinite(amount) AND amount > 0
    EXCEPT
    SELECT * EXCLUDE (
        transaction_hash_key, customer_hash_key, account_hash_key, merchant_hash_key, load_date)
    FROM raw_transactions
)
SELECT md5(transaction_id) AS transaction_hash_key, md5(customer_id) AS customer_hash_key,
       md5(account_id) AS account_hash_key, md5(merchant_id) AS merchant_hash_key,
       * EXCLUDE (record_source), TIMESTAMP '2025-07-01' AS load_date, record_source
FROM missing
