SELECT link_hash_key, row_number() OVER life AS version_no, transaction_id, customer_hash_key,
       merchant_hash_key, amount, currency, status, is_suspicious, v.load_date AS valid_from,
       lead(v.load_date) OVER life AS valid_to, lead(v.load_date) OVER life IS NULL AS is_current
FROM $sat_transaction_details_load v
JOIN $link_transaction_load USING (link_hash_key)
WINDOW life AS (PARTITION BY link_hash_key ORDER BY v.load_date)
