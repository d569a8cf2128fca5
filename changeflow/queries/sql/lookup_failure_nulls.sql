SELECT request_id, qid,
       CASE
           WHEN status_code IS NULL THEN 'timeout'
           WHEN status_code <> 200 THEN 'http_error'
           WHEN entities IS NULL THEN 'bad_body'
           WHEN label IS NULL THEN 'not_returned'
           ELSE 'ok'
       END AS outcome,
       label, "desc"
FROM {{ asked }} LEFT JOIN {{ answers }} USING (request_id, qid)
