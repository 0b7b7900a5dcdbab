SELECT merchant_id, paid_month, count(*) AS payment_count, count(disputed_at) AS disputed_count,
       count(*) FILTER (is_fraud) AS fraud_count, count(disputed_at) / count(*) AS dispute_rate,
       avg(disputed_at::DATE - paid_day) AS avg_days_to_dispute
FROM $payments_with_disputes
WHERE status = 'completed'
GROUP BY ALL
