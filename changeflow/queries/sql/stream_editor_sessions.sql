WITH paused AS (
    SELECT "user", wiki, is_bot, "timestamp",
           "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS pause
    FROM {{ timed_messages }}
    WHERE "user" IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY "user" ORDER BY "timestamp") AS session
    FROM paused
)
SELECT "user",
       make_timestamp(min("timestamp") * 1000000) AS session_start,
       make_timestamp(max("timestamp") * 1000000) AS session_end,
       count(*) AS event_count, count(*) FILTER (is_bot) AS bot_events, count(DISTINCT wiki) AS wikis
FROM numbered
GROUP BY "user", session
