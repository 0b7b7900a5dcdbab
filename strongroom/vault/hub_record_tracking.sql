SELECT 'hub_customer' AS hub_name, customer_hash_key AS hash_key, customer_id AS business_key,
       load_date, record_source
FROM raw_transactions
UNION
SELECT 'hub_account', account_hash_key, account_id, load_date, record_source
FROM raw_transactions
WHERE account_hash_key IS NOT NULL
UNION
SELECT 'hub_merchant', merchant_hash_key, merchant_id, load_date, record_source
FROM raw_transactions
