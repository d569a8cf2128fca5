-- The window counts of the stored silver.
WITH events AS (
    SELECT "timestamp", wiki, coalesce(bot, false) AS is_bot, type
    FROM stored_silver
    WHERE "timestamp" BETWEEN 0 AND 4102444799
)
SELECT * FROM {{ gold_of_events }}
