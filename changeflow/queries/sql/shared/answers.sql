-- Each entity in each good answer.
SELECT request_id, requested_at, qid,
       coalesce(entities -> qid ->> '$.labels.en.value', '') AS label,
       coalesce(entities -> qid ->> '$.descriptions.en.value', '') AS "desc"
FROM (SELECT *, unnest(list_distinct(json_keys(entities))) AS qid FROM {{ responses }})
