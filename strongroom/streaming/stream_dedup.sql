-- Holds as long as no copy trails the first by more than the horizon.
SELECT DISTINCT transaction_id, event_timestamp, status, amount, is_suspicious
FROM $valid_messages
