WITH delays AS (
    SELECT max("timestamp") OVER (
               ORDER BY epoch_us(broker_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - "timestamp" AS delay
    FROM {{ credible_messages }}
),
losses AS (
    SELECT allowed_seconds, (SELECT count(*) FROM delays WHERE delay > allowed_seconds) AS late_events
    FROM (SELECT unnest([0, 60, 300, 600, 1800, 3600]) AS allowed_seconds)
)
SELECT *, late_events / (SELECT nullif(count(*), 0) FROM delays) AS late_share FROM losses
