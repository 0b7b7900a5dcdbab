WITH attempts AS (SELECT DISTINCT * FROM message_repairs),
-- A repair is decoded as a message that has the repair's id for its offset.
usable AS (
    WITH topic_messages AS (
        SELECT 0 AS msg_partition, repair_id AS msg_offset, repaired_at AS msg_time,
               NULL::BLOB AS msg_key, repaired_value AS msg_value
        FROM attempts
    )
    SELECT msg_offset AS repair_id, transaction_id, amount, is_suspicious FROM $valid_messages
),
quarantined AS $message_quarantine,
settled AS (
    SELECT msg_partition, msg_offset, usable.*
    FROM attempts
    JOIN usable USING (repair_id)
    SEMI JOIN quarantined USING (msg_partition, msg_offset)
    QUALIFY row_number() OVER (
        PARTITION BY msg_partition, msg_offset ORDER BY repaired_at, repair_id
    ) = 1
),
landed AS (
    SELECT transaction_id, count(*) AS raw_rows
    FROM (SELECT transaction_id FROM $valid_messages UNION ALL SELECT transaction_id FROM settled)
    GROUP BY ALL
),
tried AS (SELECT msg_partition, msg_offset, count(*) AS attempts FROM attempts GROUP BY ALL)
SELECT msg_partition, msg_offset, reason, coalesce(attempts, 0) AS repair_count,
       CASE WHEN repair_id IS NOT NULL THEN 'settled'
            WHEN attempts > 0 THEN 'still_invalid'
            ELSE 'waiting' END AS outcome,
       repair_id, transaction_id, md5(transaction_id) AS transaction_hash_key, amount,
       is_suspicious, raw_rows
FROM quarantined
LEFT JOIN tried USING (msg_partition, msg_offset)
LEFT JOIN settled USING (msg_partition, msg_offset)
LEFT JOIN landed USING (transaction_id)
