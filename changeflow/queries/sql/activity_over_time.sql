SELECT window_start_timestamp, sum(event_count)::BIGINT AS total_edits,
       row_number() OVER (ORDER BY window_start_timestamp DESC) AS position
FROM {{ history_gold }}
GROUP BY window_start_timestamp
ORDER BY position
