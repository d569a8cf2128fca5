WITH events AS {{ timed_feed_events }},
counted AS {{ in_windows }}
SELECT 'over_time' AS report, window_start::VARCHAR AS item, count(*) AS total
FROM counted GROUP BY ALL
UNION ALL
(SELECT 'top_wikis', wiki, count(*) FROM counted GROUP BY ALL ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL
SELECT 'bot_vs_human', CASE WHEN is_bot THEN 'bot' ELSE 'human' END, count(*) FROM counted GROUP BY ALL
