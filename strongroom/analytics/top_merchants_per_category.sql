SELECT paid_month, category,
       (row_number() OVER (market ORDER BY sum(cents) DESC, merchant_id))::INT AS merchant_rank,
       merchant_id, sum(cents)::DECIMAL(20, 2) AS total_amount,
       sum(cents)::DOUBLE / nullif(sum(sum(cents)) OVER market, 0) AS market_share
FROM $payments
WHERE status = 'completed'
GROUP BY paid_month, category, merchant_id
WINDOW market AS (PARTITION BY paid_month, category)
QUALIFY merchant_rank <= 5
