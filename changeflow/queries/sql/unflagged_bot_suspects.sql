WITH signed AS (SELECT * FROM {{ timed_history }} WHERE "user" IS NOT NULL AND meta.id IS NOT NULL),
once AS (
    SELECT "user", min("timestamp") AS second
    FROM signed
    WHERE "user" NOT IN (SELECT "user" FROM signed WHERE is_bot)
    GROUP BY "user", meta.id
),
spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY "user" ORDER BY second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS events
    FROM once
)
SELECT "user", max(events) AS peak_events,
       make_timestamp(first(second ORDER BY events DESC, second) * 1000000) AS peak_start,
       count(*) AS event_count
FROM spans
GROUP BY "user"
HAVING peak_events >= 10
