SELECT message_key, meta.id AS meta_id, wiki, title_url, qid, label, "desc"
FROM (SELECT *, regexp_extract(title_url, 'Q[0-9]+') AS qid FROM change_history)
LEFT JOIN {{ entity_text }} USING (qid)
