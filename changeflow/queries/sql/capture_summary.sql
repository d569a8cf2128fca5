WITH captures AS (
    SELECT capture_id, started_at, count(*) AS line_count, arg_max(line_text, line_no) <> '' AS cut_off
    FROM {{ lines }}
    GROUP BY ALL
),
frames AS (
    SELECT capture_id, line_no, data, received_at <= started_at + INTERVAL 600 SECOND AS in_time
    FROM {{ frames }}
)
SELECT capture_id, started_at, line_count,
       count(data) FILTER (in_time) AS frames_in_time,
       count(data) FILTER (NOT in_time) AS frames_over_time,
       count(line_no) FILTER (data IS NULL) AS frames_without_data,
       cut_off
FROM captures LEFT JOIN frames USING (capture_id)
GROUP BY ALL
