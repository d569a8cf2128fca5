-- The messages whose event time is neither negative nor well after their arrival.
SELECT * FROM {{ messages }}
WHERE "timestamp" BETWEEN 0 AND epoch_us(broker_time) // 1000000 + 600
