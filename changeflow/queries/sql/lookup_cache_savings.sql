WITH sightings AS (
    SELECT qid, date_trunc('hour', broker_time) AS hour_start,
           date_trunc('hour', min(broker_time) OVER (PARTITION BY qid)) AS first_hour
    FROM {{ messages }}
    WHERE qid <> ''
)
SELECT hour_start, count(DISTINCT qid) AS id_count,
       count(DISTINCT qid) FILTER (hour_start = first_hour) AS new_ids,
       (id_count + 49) // 50 AS requests_uncached, (new_ids + 49) // 50 AS requests_cached
FROM sightings
GROUP BY hour_start
