SELECT qid, label, "desc"
FROM (SELECT qid FROM {{ history_entities }} UNION SELECT qid FROM {{ messages }} WHERE qid <> '')
LEFT JOIN {{ entity_text }} USING (qid)
