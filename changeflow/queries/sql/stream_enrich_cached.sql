SELECT partition_no, offset_no, qid,
       coalesce(cache.label, service.label) AS label,
       CASE WHEN cache.label IS NULL THEN service."desc" ELSE cache."desc" END AS "desc",
       CASE
           WHEN coalesce(qid, '') = '' THEN 'no_id'
           WHEN cache.label IS NOT NULL THEN 'cache'
           WHEN service.label IS NOT NULL THEN 'service'
           ELSE 'unresolved'
       END AS origin
FROM {{ messages }}
LEFT JOIN (SELECT * FROM {{ current_entries }} WHERE qid <> '') cache USING (qid)
LEFT JOIN {{ entity_text }} service USING (qid)
