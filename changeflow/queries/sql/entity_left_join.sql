SELECT message_key, meta.id AS meta_id, wiki, qid, label, "desc"
FROM (SELECT *, regexp_extract(title_url, 'Q[0-9]+') AS qid FROM change_history)
LEFT JOIN (SELECT * FROM {{ current_entries }} WHERE qid <> '') USING (qid)
