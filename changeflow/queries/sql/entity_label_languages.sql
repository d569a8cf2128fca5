WITH terms AS (
    SELECT qid, doc, unnest(list_distinct(json_keys(doc, '$.labels'))) AS lang FROM {{ records }}
)
SELECT lang, count(DISTINCT qid) AS entities, count(*) AS event_count,
       count(*) FILTER (coalesce(doc ->> '$.labels.en.value', '') = '') AS fallback_events
FROM terms JOIN {{ history_entities }} USING (qid)
WHERE (doc -> 'labels' -> lang ->> 'value') <> ''
GROUP BY lang
