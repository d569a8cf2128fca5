-- Each distinct id of each request.
SELECT * FROM (SELECT *, unnest(list_distinct(string_split(ids, '|'))) AS qid FROM {{ responses }})
WHERE qid <> ''
