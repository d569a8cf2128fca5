SELECT meta_id, count(*) AS deliveries,
       count(DISTINCT value) AS variants, count(DISTINCT partition_no) AS partitions,
       min(broker_time) AS first_arrival, max(broker_time) AS last_arrival
FROM {{ messages }}
WHERE meta_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
