WITH customers AS (
    SELECT customer_id, max(paid_at) AS last_paid_at, count(*) AS payment_count,
           sum(cents)::DECIMAL(20, 2) AS total_amount, count(*) OVER () AS n
    FROM $payments
    WHERE status = 'completed'
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY last_paid_at) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // n)::INT AS spend_score
FROM customers
