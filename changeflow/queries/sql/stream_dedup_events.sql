SELECT partition_no, offset_no, meta_id, wiki, "timestamp"
FROM {{ messages }}
WINDOW deliveries AS (PARTITION BY meta_id ORDER BY broker_time, partition_no, offset_no)
QUALIFY meta_id IS NULL
    OR coalesce(broker_time > lag(broker_time) OVER deliveries + INTERVAL 3600 SECOND, true)
