SELECT msg_partition, msg_offset, msg_time,
       CASE WHEN is_malformed THEN 'malformed'
            WHEN transaction_id IS NULL THEN 'missing_transaction_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN merchant_id IS NULL THEN 'missing_merchant_id'
            WHEN amount IS NULL THEN 'missing_amount'
            ELSE 'bad_amount' END AS reason,
       octet_length(msg_value) AS value_bytes
FROM $decoded_messages
ANTI JOIN $valid_messages USING (msg_partition, msg_offset)
