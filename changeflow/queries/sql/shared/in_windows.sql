-- Each row of the relation "events" once for every window that holds it.
SELECT *,
       make_timestamp(window_start * 1000000) AS window_start_timestamp,
       make_timestamp((window_start + 300) * 1000000) AS window_end_timestamp
FROM (SELECT *, ("timestamp" // 120 - unnest([0, 1, 2])) * 120 AS window_start FROM events)
WHERE "timestamp" < window_start + 300
