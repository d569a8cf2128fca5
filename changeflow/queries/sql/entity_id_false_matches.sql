SELECT wiki, title_url, qid, label, count(*) AS event_count
FROM {{ history_entities }} LEFT JOIN {{ entity_text }} USING (qid)
WHERE len(regexp_extract_all(title_url, 'Q[0-9]+')) > 1 OR NOT regexp_matches(title_url, '[/:]Q[0-9]+$')
GROUP BY ALL
