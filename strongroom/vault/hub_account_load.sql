SELECT DISTINCT ON (account_hash_key) account_hash_key, account_id, load_date, record_source
FROM raw_transactions
WHERE account_hash_key IS NOT NULL
ORDER BY load_date, record_source NULLS FIRST, account_id NULLS FIRST
