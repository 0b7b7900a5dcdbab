WITH paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time)
              > INTERVAL 30 MINUTE AS opens
    FROM $timed_messages
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_time) AS place
    FROM paused
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS message_count, count(DISTINCT transaction_id) AS transaction_count,
       max(amount) AS max_amount
FROM numbered
GROUP BY customer_id, place
