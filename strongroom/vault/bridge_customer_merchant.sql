SELECT customer_hash_key, account_hash_key, merchant_hash_key, customer_id, account_id, merchant_id,
       count(*) AS transaction_count, min(link.load_date) AS first_load_date,
       max(link.load_date) AS last_load_date
FROM $link_transaction_load link
JOIN $hub_customer_load USING (customer_hash_key)
JOIN $hub_merchant_load USING (merchant_hash_key)
LEFT JOIN $hub_account_load USING (account_hash_key)
GROUP BY ALL
