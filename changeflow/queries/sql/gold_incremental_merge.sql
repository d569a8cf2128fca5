WITH events AS {{ all_timed_events }}
SELECT window_start_timestamp, window_end_timestamp, wiki, is_bot, type, count(*) AS event_count,
       CASE
           WHEN bool_and(origin = 'history') THEN 'kept'
           WHEN bool_and(origin = 'messages') THEN 'inserted'
           ELSE 'updated'
       END AS merge_action
FROM {{ in_windows }}
GROUP BY ALL
