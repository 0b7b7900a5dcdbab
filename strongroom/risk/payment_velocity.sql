WITH payments AS (FROM $payments WHERE account_id != ''),
history AS (
    SELECT own.transaction_id, own.account_id, own.paid_at, past.status, past.merchant_id,
           past.cents, epoch(own.paid_at - past.paid_at) / 3600 AS age
    FROM payments own
    LEFT JOIN payments past ON past.account_id = own.account_id AND past.paid_at < own.paid_at
                           AND past.paid_at >= own.paid_at - INTERVAL 720 HOUR
)
SELECT transaction_id, account_id, paid_at, count(*) FILTER (age <= 1) AS count_1h,
       count(*) FILTER (age <= 24) AS count_24h, count(age) AS count_30d,
       count(*) FILTER (age <= 24 AND status = 'failed') AS failed_24h,
       count(DISTINCT merchant_id) FILTER (age <= 24) AS merchants_24h,
       coalesce(sum(cents), 0)::DECIMAL(20, 2) AS amount_30d
FROM history
GROUP BY ALL
