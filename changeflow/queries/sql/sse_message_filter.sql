SELECT capture_id, line_no, data FROM {{ message_frames }}
