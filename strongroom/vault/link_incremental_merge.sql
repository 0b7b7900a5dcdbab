WITH contenders AS (
    SELECT *, 'stored' AS origin FROM prior_link_transaction
    UNION ALL
    SELECT transaction_hash_key, customer_hash_key, merchant_hash_key, account_hash_key,
           transaction_id, load_date, record_source, 'new'
    FROM raw_transactions
    WHERE load_date >= '2025-01-08'
)
SELECT DISTINCT ON (link_hash_key) *
FROM contenders
ORDER BY load_date, origin = 'new', customer_hash_key, merchant_hash_key,
         account_hash_key NULLS FIRST, record_source NULLS FIRST, transaction_id
