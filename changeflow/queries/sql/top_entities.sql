WITH counts AS (
    SELECT qid, row_number() OVER (ORDER BY count(*) DESC, qid) AS position,
           count(*) AS event_count, count(*) FILTER (bot) AS bot_events,
           count(DISTINCT "user") AS editors
    FROM {{ history_entities }}
    GROUP BY qid
)
SELECT qid, position, label, "desc", event_count, bot_events, editors
FROM counts LEFT JOIN {{ entity_text }} USING (qid)
WHERE position <= 100
