SELECT wiki, sum(event_count)::BIGINT AS total_edits,
       row_number() OVER (ORDER BY sum(event_count) DESC, wiki NULLS LAST) AS position
FROM {{ history_gold }}
GROUP BY wiki
ORDER BY position
LIMIT 10
