-- The stored events that are about an entity.
SELECT *, regexp_extract(title_url, 'Q[0-9]+') AS qid
FROM change_history
WHERE regexp_matches(title_url, 'Q[0-9]+')
