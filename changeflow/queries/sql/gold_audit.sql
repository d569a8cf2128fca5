SELECT window_date,
       count(*) FILTER (agrees) AS sound,
       count(*) FILTER (stored_rows = 0) AS missing,
       count(*) FILTER (stored_rows > 1 AND NOT agrees) AS repeated,
       count(*) FILTER (stored_rows = 1 AND NOT agrees) AS miscounted,
       coalesce(sum(stored_total), 0)::BIGINT AS stored_total,
       coalesce(sum(true_total), 0)::BIGINT AS true_total
FROM {{ audited_groups }}
GROUP BY window_date
