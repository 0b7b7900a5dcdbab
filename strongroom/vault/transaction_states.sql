-- The first row of each distinct state of a transaction. Going through text rounds the amount as
-- it is written, not its binary approximation.
SELECT DISTINCT ON (link_hash_key, hashdiff)
       transaction_hash_key AS link_hash_key, amount, currency, status, category, is_suspicious,
       md5(concat(amount::TEXT::DECIMAL(38, 2), currency, status, category, is_suspicious))
           AS hashdiff,
       load_date, record_source
FROM raw_transactions
ORDER BY load_date, record_source NULLS FIRST, amount, currency NULLS FIRST, status NULLS FIRST,
         category NULLS FIRST
