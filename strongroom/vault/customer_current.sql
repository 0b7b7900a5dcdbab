SELECT DISTINCT ON (customer_hash_key)
       customer_hash_key, customer_id, hub.load_date AS first_seen, customer_name, customer_email,
       customer_country, v.load_date AS version_load_date,
       count(*) OVER (PARTITION BY customer_hash_key) AS version_count
FROM $hub_customer_load hub
JOIN $sat_customer_info_load v USING (customer_hash_key)
ORDER BY v.load_date DESC
