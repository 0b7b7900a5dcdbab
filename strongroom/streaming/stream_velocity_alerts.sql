WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, msg_time) - to_minutes(unnest([0, 5])) AS window_start
    FROM $valid_messages
    WHERE account_id != ''
)
SELECT account_id, window_start, count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT merchant_id) AS merchant_count, max(amount) AS max_amount
FROM windowed
GROUP BY ALL
HAVING transaction_count >= 5
