-- Each payment with its day, its month and its amount in cents.
SELECT *, paid_at::DATE AS paid_day, (year(paid_at) * 100 + month(paid_at))::INT AS paid_month,
       amount::TEXT::DECIMAL(20, 2) AS cents
FROM $transaction_current
