-- Each group of the stored gold or of the recount, with what either has of it.
SELECT make_timestamp(start)::DATE AS window_date, count(stored) AS stored_rows,
       sum(stored) AS stored_total, sum(recounted) AS true_total,
       sum(stored) IS NOT DISTINCT FROM sum(recounted) AS agrees
FROM (
    SELECT epoch_us(window_start_timestamp) AS start, wiki, is_bot, type,
           event_count AS stored, NULL::BIGINT AS recounted
    FROM stored_gold
    UNION ALL
    SELECT epoch_us(window_start_timestamp), wiki, is_bot, type, NULL, event_count
    FROM {{ recount }}
)
GROUP BY start, wiki, is_bot, type
