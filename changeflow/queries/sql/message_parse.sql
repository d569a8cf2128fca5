SELECT * EXCLUDE (broker_time, value, doc, is_bot, qid),
       CASE WHEN "timestamp" BETWEEN 0 AND 4102444799
           THEN make_timestamp("timestamp" * 1000000)
       END AS event_timestamp,
       is_bot
FROM {{ messages }}
