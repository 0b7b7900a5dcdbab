SELECT md5(transaction_id) AS transaction_hash_key, md5(customer_id) AS customer_hash_key,
       md5(account_id) AS account_hash_key, md5(merchant_id) AS merchant_hash_key,
       transaction_id, customer_id, account_id, merchant_id, amount, currency, status,
       merchant_name, category, is_suspicious, customer_name, customer_email, customer_country,
       event_timestamp, date_trunc('second', msg_time) AS load_date, record_source
FROM $valid_messages
