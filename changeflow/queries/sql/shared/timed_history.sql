-- The stored events that have a usable time.
SELECT *,
       coalesce(bot, false) AS is_bot,
       DATE '1970-01-01' + ("timestamp" // 86400)::INT AS event_date
FROM change_history
WHERE "timestamp" BETWEEN 0 AND 4102444799
