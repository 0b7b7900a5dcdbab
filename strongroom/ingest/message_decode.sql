SELECT * EXCLUDE (msg_time, msg_value, is_malformed)
FROM $decoded_messages
