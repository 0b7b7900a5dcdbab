-- The valid messages whose event time is readable, with that time.
WITH raw_transactions AS $valid_messages
FROM $timed_rows
WHERE event_time IS NOT NULL
