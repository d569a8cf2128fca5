WITH events AS {{ timed_messages }}
SELECT window_start_timestamp, wiki, count(*) AS event_count, count(*) FILTER (is_bot) AS bot_events,
       bot_events / event_count AS bot_share
FROM {{ in_windows }}
GROUP BY window_start_timestamp, wiki
HAVING event_count >= 10 AND 5 * bot_events >= 4 * event_count
