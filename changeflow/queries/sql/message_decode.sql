SELECT partition_no, offset_no, decode(key) AS message_key, decode(value) AS json_payload
FROM change_messages
