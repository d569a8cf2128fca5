SELECT make_timestamp(minute * 60000000) AS minute_start,
       count(*) AS event_count, count(*) FILTER (is_bot) AS bot_events,
       (sum(count(*)) OVER (ORDER BY minute RANGE 59 PRECEDING))::BIGINT AS trailing_hour,
       (sum(count(*)) OVER (ORDER BY minute))::BIGINT AS running_total
FROM (SELECT "timestamp" // 60 AS minute, is_bot FROM {{ timed_history }})
GROUP BY minute
