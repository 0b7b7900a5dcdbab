WITH messages AS $valid_messages,
waiting AS (
    SELECT transaction_id, min(msg_time) AS pending_at
    FROM messages
    WHERE status = 'pending'
    GROUP BY transaction_id
)
SELECT DISTINCT ON (waiting.transaction_id)
       waiting.transaction_id, pending_at,
       coalesce(status, if((SELECT max(msg_time) FROM messages) > pending_at + INTERVAL 24 HOUR,
                           'timed_out', 'open')) AS outcome,
       msg_time AS answered_at
FROM waiting
LEFT JOIN messages ON messages.transaction_id = waiting.transaction_id
                  AND status IN ('completed', 'failed')
                  AND abs(epoch(msg_time - pending_at)) <= 24 * 3600
ORDER BY msg_time, status
