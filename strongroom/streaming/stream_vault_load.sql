SELECT link_hash_key, transaction_id, customer_id, account_id, merchant_name,
       (SELECT count(*) FROM $sat_transaction_details_load v
        WHERE v.link_hash_key = link.link_hash_key) AS transaction_versions,
       (SELECT count(*) FROM $sat_customer_info_load v
        WHERE v.customer_hash_key = link.customer_hash_key) AS customer_versions
FROM $link_transaction_load link
JOIN $hub_customer_load USING (customer_hash_key)
JOIN $hub_merchant_load USING (merchant_hash_key)
LEFT JOIN $hub_account_load USING (account_hash_key)
