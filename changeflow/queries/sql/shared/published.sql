-- What the filtering relay publishes.
SELECT capture_id, line_no, received_at,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') AS message_key,
       scrubbed AS json_payload
FROM {{ message_frames }}
WHERE received_at <= started_at + INTERVAL 600 SECOND
