SELECT capture_id, line_no, received_at, line_text
FROM {{ lines }}
QUALIFY bool_and(received_at <= started_at + INTERVAL 600 SECOND)
    OVER (PARTITION BY capture_id ORDER BY line_no)
