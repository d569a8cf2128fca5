SELECT qid, label, "desc", 'cache' AS origin FROM {{ current_entries }}
UNION ALL
SELECT qid, label, "desc", 'fetched'
FROM {{ entity_text }} SEMI JOIN {{ messages }} USING (qid) ANTI JOIN {{ current_entries }} USING (qid)
