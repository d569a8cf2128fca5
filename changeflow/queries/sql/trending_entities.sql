WITH counts AS (
    SELECT qid, "timestamp" // 3600 AS hour, count(*) AS events
    FROM {{ history_entities }}
    WHERE "timestamp" BETWEEN 0 AND 4102444799
    GROUP BY ALL
),
compared AS (
    SELECT this.qid, this.hour, this.events AS event_count, coalesce(earlier.events, 0) AS previous_count
    FROM counts this LEFT JOIN counts earlier ON this.qid = earlier.qid AND this.hour = earlier.hour + 1
)
SELECT make_timestamp(hour * 3600000000) AS hour_start, qid,
       row_number() OVER (PARTITION BY hour ORDER BY event_count - previous_count DESC, qid) AS position,
       label, event_count, previous_count
FROM compared LEFT JOIN {{ entity_text }} USING (qid)
WHERE event_count > previous_count
QUALIFY position <= 5
