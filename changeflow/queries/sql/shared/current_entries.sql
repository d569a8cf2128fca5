-- Each id's latest successful lookup in the cache.
SELECT qid, label, description AS "desc", fetched_at
FROM entity_cache
WHERE label IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY qid ORDER BY fetched_at DESC, label DESC, description DESC NULLS LAST) = 1
