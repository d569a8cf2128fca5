-- Each request with the object of entities that answered it, if any.
SELECT request_id, ids, status_code, elapsed_ms,
       make_timestamp(epoch_us(requested_at)) AS requested_at,
       CASE WHEN status_code = 200 AND json_valid(body) THEN
           CASE WHEN json_type(body, '$.entities') = 'OBJECT' THEN json_extract(body, '$.entities') END
       END AS entities
FROM lookup_responses
