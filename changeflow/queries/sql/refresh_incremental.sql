WITH events AS (
    SELECT "timestamp", wiki, is_bot, type FROM {{ timed_messages }}
    UNION ALL
    SELECT * FROM {{ timed_feed_events }}
)
SELECT * FROM {{ gold_of_events }}
