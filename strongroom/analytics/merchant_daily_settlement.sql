WITH sales AS (FROM $payments_with_disputes WHERE status = 'completed'),
bookings AS (
    SELECT merchant_id, currency, paid_day AS booking_day, cents AS sold, 0 AS taken FROM sales
    UNION ALL
    SELECT merchant_id, currency, disputed_at::DATE, 0, cents
    FROM sales
    WHERE disputed_at IS NOT NULL
)
SELECT merchant_id, currency, booking_day, sum(sold)::DECIMAL(20, 2) AS sales_amount,
       sum(taken)::DECIMAL(20, 2) AS chargeback_amount,
       sum(sold - taken)::DECIMAL(20, 2) AS net_amount,
       (sum(sum(sold - taken)) OVER so_far)::DECIMAL(20, 2) AS balance
FROM bookings
GROUP BY merchant_id, currency, booking_day
WINDOW so_far AS (PARTITION BY merchant_id, currency ORDER BY booking_day)
