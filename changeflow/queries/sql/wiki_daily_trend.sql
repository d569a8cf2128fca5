WITH days AS (
    SELECT event_date, wiki, count(*) AS event_count,
           rank() OVER (PARTITION BY event_date ORDER BY count(*) DESC) AS day_rank
    FROM {{ timed_history }}
    GROUP BY event_date, wiki
)
SELECT this.*, coalesce(earlier.event_count, 0) AS previous_count, earlier.day_rank AS previous_rank,
       (this.event_count - earlier.event_count) / earlier.event_count AS growth
FROM days this
LEFT JOIN days earlier
    ON this.wiki IS NOT DISTINCT FROM earlier.wiki AND this.event_date = earlier.event_date + 1
