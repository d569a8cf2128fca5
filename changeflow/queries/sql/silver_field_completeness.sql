WITH cells AS (
    SELECT type,
           unnest(['wiki', 'timestamp', 'title', 'title_url', 'user', 'bot', 'namespace', 'comment',
                   'meta.id', 'length.new', 'revision.old', 'revision.new']) AS field,
           unnest([wiki, "timestamp"::VARCHAR, title, title_url, "user", bot::VARCHAR,
                   namespace::VARCHAR, comment, meta.id, length.new::VARCHAR,
                   revision.old::VARCHAR, revision.new::VARCHAR]) AS value
    FROM change_history
)
SELECT type, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY ALL
