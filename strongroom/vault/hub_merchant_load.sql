SELECT DISTINCT ON (merchant_hash_key)
       merchant_id, merchant_hash_key, merchant_name, category, load_date, record_source
FROM raw_transactions
ORDER BY load_date, merchant_name NULLS FIRST, category NULLS FIRST, record_source NULLS FIRST,
         merchant_id
