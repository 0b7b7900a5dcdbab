SELECT customer_hash_key, md5(concat(customer_name, customer_email, customer_country)) AS hashdiff,
       count(DISTINCT [customer_name, customer_email, customer_country]) AS variant_count,
       count(*) AS row_count, min(load_date) AS first_load_date
FROM raw_transactions
GROUP BY ALL
HAVING variant_count > 1
