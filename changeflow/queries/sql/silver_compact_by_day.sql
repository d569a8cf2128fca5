SELECT CASE WHEN "timestamp" BETWEEN 0 AND 4102444799
           THEN DATE '1970-01-01' + ("timestamp" // 86400)::INT
       END AS event_date,
       sum(copies)::BIGINT AS rows_in, count(*) AS rows_out, count(DISTINCT wiki) AS wikis
FROM (SELECT *, count(*) AS copies FROM change_history GROUP BY ALL)
GROUP BY ALL
