WITH judged AS (
    SELECT qid, old, new,
           CASE
               WHEN epoch_us((SELECT max(fetched_at) FROM entity_cache)) - epoch_us(old.fetched_at)
                   <= 72 * 3600e6 THEN 'fresh'
               WHEN new.label IS NULL THEN 'unavailable'
               WHEN new.label = old.label AND new."desc" = old."desc" THEN 'confirmed'
               ELSE 'changed'
           END AS outcome
    FROM {{ current_entries }} old LEFT JOIN {{ entity_text }} new USING (qid)
)
SELECT qid, old.label AS old_label,
       CASE outcome WHEN 'changed' THEN new.label ELSE old.label END AS label,
       CASE outcome WHEN 'changed' THEN new."desc" ELSE old."desc" END AS "desc",
       outcome
FROM judged
