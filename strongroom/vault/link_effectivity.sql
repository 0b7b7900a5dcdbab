WITH states AS (
    SELECT DISTINCT ON (link_hash_key, load_date)
           transaction_hash_key AS link_hash_key, load_date,
           [customer_hash_key, merchant_hash_key, account_hash_key] AS state
    FROM raw_transactions
    ORDER BY customer_hash_key, merchant_hash_key, account_hash_key NULLS FIRST
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY link_hash_key ORDER BY load_date)
)
SELECT link_hash_key, row_number() OVER life AS version_no, state[1] AS customer_hash_key,
       state[2] AS merchant_hash_key, state[3] AS account_hash_key, load_date AS valid_from,
       lead(load_date) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY link_hash_key ORDER BY load_date)
