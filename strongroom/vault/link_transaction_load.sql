SELECT DISTINCT ON (link_hash_key)
       transaction_hash_key AS link_hash_key, customer_hash_key, merchant_hash_key,
       account_hash_key, transaction_id, load_date, record_source
FROM raw_transactions
ORDER BY load_date, customer_hash_key, merchant_hash_key, account_hash_key NULLS FIRST,
         record_source NULLS FIRST, transaction_id
