SELECT DISTINCT ON (link_hash_key) *, count(*) OVER (PARTITION BY link_hash_key) - 1 AS rows_removed
FROM prior_link_transaction
ORDER BY load_date, customer_hash_key, merchant_hash_key, account_hash_key NULLS FIRST,
         record_source NULLS FIRST, transaction_id
