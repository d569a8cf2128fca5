WITH counts AS (
    SELECT event_date, wiki, title, count(DISTINCT "user") AS editors, count(*) AS changes
    FROM {{ timed_history }}
    WHERE type IN ('edit', 'new') AND NOT is_bot
        AND wiki IS NOT NULL AND title IS NOT NULL AND "user" IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, wiki, title,
       row_number() OVER (PARTITION BY event_date ORDER BY editors DESC, changes DESC, wiki, title) AS position,
       editors, changes
FROM counts
QUALIFY position <= 10
