WITH listed AS (
    SELECT *, list_distinct(
        [nullif(trim(piece, ' '), '') FOR piece IN string_split(log_params.actions, ',')]) AS measures
    FROM change_history
    WHERE type = 'log'
)
SELECT wiki, log_type, log_action, log_params.filter AS filter_id, measure, count(*) AS event_count,
       count(DISTINCT "user") AS users, count(DISTINCT title) AS pages
FROM (SELECT *, unnest(CASE WHEN len(measures) > 0 THEN measures ELSE [NULL] END) AS measure FROM listed)
GROUP BY ALL
