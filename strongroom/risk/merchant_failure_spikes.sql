WITH days AS (
    SELECT merchant_id, paid_day, count(*) AS payment_count,
           count(*) FILTER (status = 'failed') AS failed_count
    FROM $payments
    GROUP BY ALL
)
SELECT *, coalesce(sum(payment_count) OVER weeks, 0)::BIGINT AS baseline_count,
       coalesce(sum(failed_count) OVER weeks, 0)::BIGINT AS baseline_failed,
       failed_count >= 5 AND baseline_count >= 10
           AND failed_count * baseline_count > 3 * baseline_failed * payment_count AS is_spike
FROM days
WINDOW weeks AS (PARTITION BY merchant_id ORDER BY paid_day
                 RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
