SELECT message_key, meta_id, id, wiki, type, bot, "timestamp", "user", title, title_url,
       qid, label, "desc"
FROM {{ messages }} LEFT JOIN {{ entity_text }} USING (qid)
