WITH centred AS (
    SELECT *, median(cents::DECIMAL(24, 4)) OVER (PARTITION BY customer_id, currency) AS middle
    FROM $payments
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER wallet AS deviation, count(*) OVER wallet AS n
    FROM centred
    WINDOW wallet AS (PARTITION BY customer_id, currency)
)
SELECT transaction_id, customer_id, currency, cents AS amount, middle::DOUBLE AS median_amount,
       deviation::DOUBLE AS median_deviation, (cents - middle)::DOUBLE / deviation AS score
FROM spread
WHERE n >= 8 AND deviation > 0 AND cents - middle > 10 * deviation
