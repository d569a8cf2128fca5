WITH dated AS (
    SELECT meta.id AS meta_id, qid, make_timestamp("timestamp" * 1000000) AS event_timestamp
    FROM {{ history_entities }}
    WHERE "timestamp" BETWEEN 0 AND 4102444799
),
known AS (
    SELECT qid, make_timestamp(epoch_us(fetched_at)) AS fetched_at, max(label) AS label
    FROM entity_cache
    WHERE label IS NOT NULL
    GROUP BY ALL
)
SELECT dated.*, label, fetched_at
FROM dated ASOF LEFT JOIN known ON dated.qid = known.qid AND event_timestamp >= fetched_at
