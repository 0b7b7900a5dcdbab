WITH rated AS (
    SELECT *, if(currency = 'EUR', 1, (
        SELECT eur_per_unit
        FROM fx_rates
        WHERE fx_rates.currency = payment.currency AND rate_date <= paid_day
          AND eur_per_unit IS NOT NULL
        ORDER BY rate_date DESC, published_at DESC, eur_per_unit DESC
        LIMIT 1)) AS rate
    FROM $payments payment
    WHERE status = 'completed'
)
SELECT paid_month, category, count(*) AS payment_count, count(*) - count(rate) AS unconverted_count,
       coalesce(sum(amount * rate), 0) AS total_eur
FROM rated
GROUP BY ALL
