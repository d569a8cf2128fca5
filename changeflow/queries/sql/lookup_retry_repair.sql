WITH entries AS (
    SELECT qid, label, "desc", 'fetched' AS origin FROM {{ entity_text }}
    UNION ALL
    SELECT qid, label, "desc", 'cache' FROM {{ current_entries }}
    WHERE qid NOT IN (SELECT qid FROM {{ entity_text }})
)
SELECT qid, failures, label, "desc", origin
FROM {{ retry_queue }} LEFT JOIN entries USING (qid)
