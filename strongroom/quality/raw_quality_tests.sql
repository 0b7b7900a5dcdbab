WITH failing AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (account_id IS NULL) AS account_id_not_null,
           count(*) FILTER (status NOT IN ('completed', 'pending', 'failed')) AS status_accepted,
           count(*) FILTER (currency NOT IN ('EUR', 'USD', 'GBP')) AS currency_accepted,
           count(*) FILTER (customer_country NOT IN ('NL', 'DE', 'FR', 'GB', 'US', 'IT', 'ES'))
               AS country_accepted,
           count(*) FILTER (abs(amount * 100 - round(amount * 100)) > 0.001) AS amount_two_places,
           count(*) FILTER (event_time IS NULL) AS event_timestamp_readable,
           count(*) FILTER (transaction_hash_key IS DISTINCT FROM md5(transaction_id)
                            OR customer_hash_key IS DISTINCT FROM md5(customer_id)
                            OR account_hash_key IS DISTINCT FROM md5(account_id)
                            OR merchant_hash_key IS DISTINCT FROM md5(merchant_id))
               AS hash_keys_match
    FROM $timed_rows
)
SELECT test_name, rows_checked, failures, failures = 0 AS passed
FROM (UNPIVOT failing ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME test_name VALUE failures)
