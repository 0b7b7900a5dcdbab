WITH known_at_close AS (FROM raw_transactions WHERE load_date < '2025-04-01'),
sides AS (
    SELECT *, true AS is_final FROM $payments
    UNION ALL
    SELECT *, false FROM (WITH raw_transactions AS (FROM known_at_close) FROM $payments)
)
SELECT category, currency, count(*) FILTER (NOT is_final) AS reported_count,
       count(*) FILTER (is_final) AS final_count,
       sum(if(is_final, 0, cents))::DECIMAL(20, 2) AS reported_amount,
       sum(if(is_final, cents, 0))::DECIMAL(20, 2) AS final_amount,
       sum(if(is_final, cents, -cents))::DECIMAL(20, 2) AS difference
FROM sides
WHERE status = 'completed' AND paid_at < '2025-04-01'
GROUP BY ALL
