SELECT wiki, "user", row_number() OVER by_size AS position, count(*) AS event_count,
       count(*) FILTER (bot) AS bot_events, count(DISTINCT title) AS pages,
       sum(count(*)) OVER by_size / sum(count(*)) OVER (PARTITION BY wiki) AS cumulative_share
FROM change_history
WHERE "user" IS NOT NULL
GROUP BY wiki, "user"
WINDOW by_size AS (PARTITION BY wiki ORDER BY count(*) DESC, "user")
QUALIFY position <= 10
