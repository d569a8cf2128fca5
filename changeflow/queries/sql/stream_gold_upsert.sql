WITH events AS {{ timed_messages }}
SELECT window_start_timestamp, window_end_timestamp, wiki, is_bot, type,
       count(DISTINCT meta_id) + count(*) FILTER (meta_id IS NULL) AS event_count
FROM {{ in_windows }}
GROUP BY ALL
