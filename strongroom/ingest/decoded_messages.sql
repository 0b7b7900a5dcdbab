-- Each message with its payment fields.
SELECT msg_partition, msg_offset,
       body ->> 'transaction_id' AS transaction_id,
       body ->> 'customer_id' AS customer_id,
       body ->> 'account_id' AS account_id,
       body ->> 'merchant_id' AS merchant_id,
       CASE WHEN json_type(body, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'amount' AS DOUBLE) END AS amount,
       body ->> 'currency' AS currency,
       body ->> 'status' AS status,
       body ->> 'merchant_name' AS merchant_name,
       body ->> 'category' AS category,
       CASE WHEN json_type(body, 'is_suspicious') = 'BOOLEAN'
            THEN (body ->> 'is_suspicious') = 'true' END AS is_suspicious,
       body ->> 'customer_name' AS customer_name,
       body ->> 'customer_email' AS customer_email,
       body ->> 'customer_country' AS customer_country,
       body ->> 'event_timestamp' AS event_timestamp,
       body ->> 'record_source' AS record_source,
       msg_time, msg_value, body IS NULL AS is_malformed
FROM $message_text
