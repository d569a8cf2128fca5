SELECT count(*) AS messages,
       count(*) FILTER (qid IS NULL) AS null_ids,
       count(*) FILTER (qid = '') AS empty_ids,
       count(*) FILTER (qid <> '') AS usable_ids,
       count(DISTINCT nullif(qid, '')) AS id_count
FROM {{ messages }}
