SELECT capture_id, line_no, message_key, json_payload FROM {{ published }}
