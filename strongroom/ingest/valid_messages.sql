-- The messages that the ingest accepts.
SELECT * EXCLUDE (msg_value, is_malformed) REPLACE (coalesce(is_suspicious, false) AS is_suspicious)
FROM $decoded_messages
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND merchant_id IS NOT NULL
  AND isfinite(amount) AND amount > 0
