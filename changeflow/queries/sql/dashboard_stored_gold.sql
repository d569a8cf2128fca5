SELECT 'over_time' AS report, (epoch_us(window_start_timestamp) // 1000000)::VARCHAR AS item,
       sum(event_count)::BIGINT AS total,
       row_number() OVER (ORDER BY window_start_timestamp DESC) AS position
FROM stored_gold GROUP BY window_start_timestamp
UNION ALL
SELECT 'top_wikis', wiki, sum(event_count)::BIGINT,
       row_number() OVER (ORDER BY sum(event_count) DESC, wiki NULLS LAST) AS position
FROM stored_gold GROUP BY wiki
QUALIFY position <= 10
UNION ALL
SELECT 'bot_vs_human', CASE WHEN is_bot THEN 'bot' ELSE 'human' END, sum(event_count)::BIGINT,
       row_number() OVER (ORDER BY is_bot DESC)
FROM stored_gold GROUP BY is_bot
