WITH neighbours AS (
    SELECT meta.topic AS source_topic, meta.partition AS source_partition, meta.offset AS later,
           lag(meta.offset) OVER (PARTITION BY meta.topic, meta.partition ORDER BY meta.offset) AS earlier
    FROM change_history
    WHERE meta.topic IS NOT NULL AND meta.partition IS NOT NULL AND meta.offset IS NOT NULL
)
SELECT source_topic, source_partition, earlier + 1 AS first_missing, later - 1 AS last_missing,
       later - 1 - earlier AS missing_events
FROM neighbours
WHERE later::HUGEINT - earlier > 1
