SELECT message_key, meta_id, wiki, "timestamp", schema_uri, notify_url, qid, label, "desc"
FROM {{ messages }} LEFT JOIN {{ entity_text }} USING (qid)
UNION ALL BY NAME
SELECT message_key, meta.id AS meta_id, wiki, "timestamp" FROM change_history
