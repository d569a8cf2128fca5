-- The window counts of the relation "events".
SELECT window_start_timestamp, window_end_timestamp, wiki, is_bot, type, count(*) AS event_count
FROM {{ in_windows }}
GROUP BY ALL
