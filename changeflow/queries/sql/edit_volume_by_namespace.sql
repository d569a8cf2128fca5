SELECT wiki, namespace, coalesce(bot, false) AS is_bot, count(*) AS changes,
       count(*) FILTER (minor) AS minor_changes, count(*) FILTER (NOT patrolled) AS unpatrolled,
       coalesce(sum(growth) FILTER (growth > 0), 0)::BIGINT AS bytes_added,
       coalesce(-sum(growth) FILTER (growth < 0), 0)::BIGINT AS bytes_removed
FROM (
    SELECT *, length.new - CASE type WHEN 'new' THEN coalesce(length.old, 0) ELSE length.old END AS growth
    FROM change_history
    WHERE type IN ('edit', 'new')
)
GROUP BY ALL
