WITH states AS (
    SELECT DISTINCT ON (customer_id, load_date)
           customer_id, load_date, [customer_name, customer_email, customer_country] AS state
    FROM raw_transactions
    ORDER BY customer_name NULLS FIRST, customer_email NULLS FIRST, customer_country NULLS FIRST
), changes AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT customer_id, row_number() OVER life AS version_no, state[1] AS customer_name,
       state[2] AS customer_email, state[3] AS customer_country, load_date AS valid_from,
       lead(load_date) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY customer_id ORDER BY load_date)
