SELECT grouping(event_date, wiki, type, is_bot)::INT AS rolled_up, event_date, wiki, type, is_bot,
       count(*) AS event_count, count(DISTINCT "user") AS editors
FROM {{ timed_history }}
GROUP BY CUBE (event_date, wiki, type, is_bot)
HAVING count(*) > 0
