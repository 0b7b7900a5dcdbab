SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, category, currency,
       count(*) AS message_count, sum(amount) AS total_amount,
       count(*) FILTER (is_suspicious) AS suspicious_count
FROM $timed_messages
WHERE event_time BETWEEN msg_time - INTERVAL 1 HOUR AND msg_time + INTERVAL 1 HOUR
GROUP BY ALL
