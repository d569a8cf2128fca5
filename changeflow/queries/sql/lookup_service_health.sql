SELECT date_trunc('hour', requested_at) AS hour_start,
       count(*) AS requests,
       sum(len(regexp_extract_all(ids, '[^|]+')))::BIGINT AS ids_asked,
       count(*) FILTER (status_code IS NULL) AS timeouts,
       count(*) FILTER (status_code = 429) AS throttled,
       count(*) FILTER (status_code NOT IN (200, 429)) AS other_errors,
       count(*) FILTER (status_code = 200 AND entities IS NULL) AS bad_bodies,
       count(entities) AS succeeded,
       list(elapsed_ms::BIGINT ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM {{ responses }}
GROUP BY 1
