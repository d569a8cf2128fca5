SELECT wiki, count(*) AS event_count,
       count(*) FILTER (coalesce(qid, '') = '') AS no_id,
       count(*) FILTER (qid <> '' AND label IS NULL) AS unresolved,
       count(*) FILTER (label = '') AS no_english,
       count(*) FILTER (label <> '') AS labelled,
       labelled / nullif(event_count - no_id, 0) AS coverage
FROM (SELECT wiki, regexp_extract(title_url, 'Q[0-9]+') AS qid FROM change_history)
LEFT JOIN {{ entity_text }} USING (qid)
GROUP BY wiki
