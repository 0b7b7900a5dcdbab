WITH gaps AS (
    SELECT *, paid_day - lag(paid_day) OVER (
        PARTITION BY customer_id, merchant_id, currency, amount ORDER BY paid_at) AS gap
    FROM $payments
    WHERE status = 'completed'
)
SELECT customer_id, merchant_id, currency, amount, count(*) AS payment_count,
       count(*) FILTER (gap BETWEEN 26 AND 35) AS monthly_gaps, min(paid_day) AS first_day,
       max(paid_day) AS last_day
FROM gaps
GROUP BY ALL
HAVING payment_count >= 3 AND monthly_gaps > count(gap) / 2
