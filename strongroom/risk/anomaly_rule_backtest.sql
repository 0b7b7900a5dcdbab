WITH trials AS (
    SELECT *, unnest([100, 250, 500, 1000, 2500, 5000, 10000]) AS amount_limit
    FROM $payments_with_disputes
), verdicts AS (
    SELECT amount_limit, is_fraud, amount > amount_limit OR is_suspicious
               OR (status IS NOT DISTINCT FROM 'failed' AND amount > 100) AS alerts
    FROM trials
)
SELECT amount_limit, count(*) FILTER (alerts) AS alert_count,
       count(*) FILTER (alerts AND is_fraud) AS caught_count,
       count(*) FILTER (is_fraud AND NOT alerts) AS missed_count,
       caught_count / nullif(alert_count, 0) AS alert_precision,
       caught_count / nullif(caught_count + missed_count, 0) AS alert_recall
FROM verdicts
GROUP BY amount_limit
