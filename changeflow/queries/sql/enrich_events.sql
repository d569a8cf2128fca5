SELECT partition_no, offset_no, qid, label, "desc"
FROM {{ messages }} LEFT JOIN {{ entity_text }} USING (qid)
