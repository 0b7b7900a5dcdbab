WITH states AS (
    SELECT DISTINCT ON (customer_hash_key, hashdiff)
           customer_hash_key, customer_name, customer_email, customer_country,
           md5(concat(customer_name, customer_email, customer_country)) AS hashdiff,
           load_date, record_source
    FROM raw_transactions
    ORDER BY load_date, record_source NULLS FIRST, customer_name NULLS FIRST,
             customer_email NULLS FIRST, customer_country NULLS FIRST
)
SELECT DISTINCT ON (customer_hash_key, load_date) *
FROM states
ORDER BY hashdiff
