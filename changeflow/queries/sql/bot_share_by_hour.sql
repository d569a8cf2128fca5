WITH timed AS (SELECT wiki, is_bot, ("timestamp" // 3600 % 24)::INT AS hour_of_day FROM {{ timed_history }})
SELECT grid.wiki, grid.hour_of_day,
       count(*) FILTER (is_bot) AS bot_events, count(*) FILTER (NOT is_bot) AS human_events,
       avg(is_bot::INT) AS bot_share
FROM (SELECT wiki, unnest(range(24))::INT AS hour_of_day FROM (SELECT DISTINCT wiki FROM timed)) grid
LEFT JOIN timed ON grid.wiki IS NOT DISTINCT FROM timed.wiki AND grid.hour_of_day = timed.hour_of_day
GROUP BY ALL
