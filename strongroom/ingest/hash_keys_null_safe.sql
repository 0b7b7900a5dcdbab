SELECT transaction_id, customer_id, account_id, merchant_id,
       md5(ifnull(transaction_id, 'UNKNOWN')) AS transaction_hash_key,
       md5(ifnull(customer_id, 'UNKNOWN')) AS customer_hash_key,
       md5(ifnull(account_id, 'UNKNOWN')) AS account_hash_key,
       md5(ifnull(merchant_id, 'UNKNOWN')) AS merchant_hash_key
FROM unsent_transactions
