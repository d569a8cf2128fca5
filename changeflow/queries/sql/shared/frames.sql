-- The closed frames, each under the number of its closing line.
WITH grouped AS (
    SELECT *,
           count(*) FILTER (line_text = '') OVER (PARTITION BY capture_id ORDER BY line_no DESC) AS run,
           regexp_replace(
               regexp_replace(line_text, '^(data|event|id):[\t-\r\x{85}\pZ]*', ''), '[\t-\r\x{85}\pZ]+$', ''
           ) AS value
    FROM {{ lines }}
)
SELECT capture_id, started_at,
       max(line_no) AS line_no,
       arg_max(received_at, line_no) AS received_at,
       coalesce(nullif(arg_max(value, line_no) FILTER (line_text ^@ 'event:'), ''), 'message') AS event,
       arg_max(value, line_no) FILTER (line_text ^@ 'id:') AS frame_id,
       string_agg(value, chr(10) ORDER BY line_no) FILTER (line_text ^@ 'data:') AS data
FROM grouped
WHERE run > 0
GROUP BY capture_id, started_at, run
HAVING count(*) > 1
