SELECT make_timestamp(earlier * 1000000) AS silence_start,
       make_timestamp(later * 1000000) AS silence_end,
       later - earlier AS silent_seconds
FROM (
    SELECT "timestamp" AS later, lag("timestamp") OVER (ORDER BY "timestamp") AS earlier
    FROM {{ timed_history }}
)
WHERE later - earlier > 300
