WITH hours AS (
    SELECT wiki, "timestamp" // 3600 AS hour, count(*) AS event_count, count(*) FILTER (is_bot) AS bot_events
    FROM {{ timed_history }}
    GROUP BY ALL
)
SELECT wiki, make_timestamp(hour * 3600000000) AS hour_start, event_count,
       coalesce(sum(event_count) OVER day_before, 0) / 24 AS baseline, bot_events
FROM hours
WINDOW day_before AS (PARTITION BY wiki ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY event_count >= 10 AND event_count > 4 * baseline
