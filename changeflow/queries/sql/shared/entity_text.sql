SELECT qid,
       coalesce(doc ->> '$.labels.en.value', '') AS label,
       coalesce(doc ->> '$.descriptions.en.value', '') AS "desc"
FROM {{ records }}
WHERE qid <> ''
