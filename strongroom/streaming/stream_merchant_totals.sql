WITH states AS (
    SELECT DISTINCT ON (transaction_id) *, amount::TEXT::DECIMAL(20, 2) AS cents
    FROM $valid_messages
    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
SELECT merchant_id, currency, count(*) AS transaction_count,
       count(*) FILTER (status = 'pending') AS pending_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       sum(if(status = 'completed', cents, 0))::DECIMAL(20, 2) AS completed_amount
FROM states
GROUP BY ALL
