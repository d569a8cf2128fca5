SELECT wiki, sum(3 - "timestamp" // 60 % 2)::BIGINT AS total_edits, count(*) AS event_count,
       count(*) / sum(count(*)) OVER () AS share
FROM {{ timed_history }}
GROUP BY wiki
