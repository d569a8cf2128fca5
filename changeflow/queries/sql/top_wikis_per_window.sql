SELECT window_start_timestamp, wiki,
       row_number() OVER (same_window ORDER BY sum(event_count) DESC, wiki NULLS LAST) AS position,
       sum(event_count)::BIGINT AS event_count,
       sum(event_count) / sum(sum(event_count)) OVER same_window AS share
FROM {{ history_gold }}
GROUP BY window_start_timestamp, wiki
WINDOW same_window AS (PARTITION BY window_start_timestamp)
QUALIFY position <= 10
