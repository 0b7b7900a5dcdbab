SELECT DISTINCT ON (customer_hash_key) customer_id, customer_hash_key, load_date, record_source
FROM raw_transactions
ORDER BY load_date, record_source NULLS FIRST, customer_id
