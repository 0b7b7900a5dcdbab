WITH events AS (SELECT *, coalesce(event_time, load_date) AS occurred FROM $timed_rows)
SELECT DISTINCT ON (transaction_id)
       transaction_id, customer_id, account_id, merchant_id, amount, currency, status, category,
       is_suspicious, customer_country, min(occurred) OVER (PARTITION BY transaction_id) AS paid_at,
       occurred AS updated_at
FROM events
ORDER BY occurred DESC, load_date DESC, customer_id, account_id NULLS FIRST, merchant_id, amount,
         currency NULLS FIRST, status NULLS FIRST, category NULLS FIRST, is_suspicious,
         customer_country NULLS FIRST
