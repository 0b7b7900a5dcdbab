-- Every row of the six vault tables, with its content as text.
SELECT 'hub_customer' AS table_name, customer_hash_key AS hash_key, load_date,
       to_json(held)::VARCHAR AS content
FROM $hub_customer_load AS held
UNION ALL
SELECT 'hub_account', account_hash_key, load_date, to_json(held) FROM $hub_account_load AS held
UNION ALL
SELECT 'hub_merchant', merchant_hash_key, load_date, to_json(held) FROM $hub_merchant_load AS held
UNION ALL
SELECT 'link_transaction', link_hash_key, load_date, to_json(held)
FROM $link_transaction_load AS held
UNION ALL
SELECT 'sat_transaction_details', link_hash_key, load_date, to_json(held)
FROM $sat_transaction_details_load AS held
UNION ALL
SELECT 'sat_customer_info', customer_hash_key, load_date, to_json(held)
FROM $sat_customer_info_load AS held
