SELECT DISTINCT ON (link_hash_key, anomaly.load_date)
       transaction_id, link_hash_key, customer_id, customer_name, customer_email, customer_country,
       amount, currency, status, category, anomaly_reason, anomaly.load_date,
       info.load_date AS customer_load_date
FROM $labelled_versions anomaly
JOIN $link_transaction_load USING (link_hash_key)
JOIN $hub_customer_load USING (customer_hash_key)
JOIN $sat_customer_info_load info USING (customer_hash_key)
WHERE anomaly_reason IS NOT NULL AND info.load_date <= anomaly.load_date
ORDER BY info.load_date DESC
