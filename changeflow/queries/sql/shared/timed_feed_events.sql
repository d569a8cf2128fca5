-- The events that the filtering relay publishes and that have a usable event time.
SELECT TRY_CAST(regexp_extract(doc -> '$.timestamp', '^-?[0-9]+$') AS BIGINT) AS "timestamp",
       doc ->> '$.wiki' AS wiki,
       coalesce((doc -> '$.bot')::VARCHAR = 'true', false) AS is_bot,
       doc ->> '$.type' AS type
FROM (SELECT CASE WHEN json_valid(json_payload) THEN json_payload::JSON END AS doc
      FROM {{ published }})
WHERE "timestamp" BETWEEN 0 AND 4102444799
