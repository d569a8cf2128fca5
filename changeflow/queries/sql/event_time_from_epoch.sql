SELECT partition_no, offset_no, "timestamp",
       CASE WHEN "timestamp" BETWEEN 0 AND 4102444799
           THEN make_timestamp("timestamp" * 1000000)
       END AS event_timestamp
FROM {{ messages }}
