SELECT field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
            ELSE 'number' END AS json_type,
       count(*) AS message_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen,
       field.key IN ('transaction_id', 'customer_id', 'account_id', 'merchant_id', 'amount',
                     'currency', 'status', 'merchant_name', 'category', 'is_suspicious',
                     'customer_name', 'customer_email', 'customer_country', 'event_timestamp',
                     'record_source') AS in_schema
FROM $message_text, LATERAL json_each(body) AS field
GROUP BY ALL
