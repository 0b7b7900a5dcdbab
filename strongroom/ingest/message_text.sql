-- Each message's value as text, if it is one JSON object.
SELECT msg_partition, msg_offset, msg_time, msg_value,
       CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS body
FROM (SELECT *, try(decode(msg_value)) AS text FROM topic_messages)
