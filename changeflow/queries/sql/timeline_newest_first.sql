SELECT window_start_timestamp, sum(event_count)::BIGINT AS total_edits
FROM {{ history_gold }}
GROUP BY ALL
ORDER BY window_start_timestamp DESC
