-- The readable records of the entity service.
SELECT qid, doc
FROM (SELECT qid, CASE WHEN json_valid(record_json) THEN record_json::JSON END AS doc FROM entity_records)
WHERE json_type(doc) = 'OBJECT'
