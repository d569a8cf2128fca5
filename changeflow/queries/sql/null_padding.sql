SELECT partition_no, offset_no, qid, NULL::VARCHAR AS label, NULL::VARCHAR AS "desc"
FROM {{ messages }}
WHERE coalesce(qid, '') = ''
