SELECT capture_id, line_no, strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') AS message_key
FROM {{ lines }}
