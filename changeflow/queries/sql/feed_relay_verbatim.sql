SELECT capture_id, line_no,
       strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') AS message_key,
       data AS json_payload
FROM {{ frames }} SEMI JOIN {{ lines_until_time_is_up }} USING (capture_id, line_no)
WHERE data IS NOT NULL
