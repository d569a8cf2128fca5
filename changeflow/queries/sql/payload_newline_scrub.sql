SELECT capture_id, line_no, scrubbed AS json_payload, scrubbed <> data AS was_scrubbed
FROM {{ message_frames }}
