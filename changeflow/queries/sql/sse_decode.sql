SELECT capture_id,
       row_number() OVER (PARTITION BY capture_id ORDER BY line_no) AS frame_no,
       received_at, event, frame_id, data
FROM {{ frames }}
