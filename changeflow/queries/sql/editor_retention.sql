WITH visits AS (
    SELECT "user", event_date, min(event_date) OVER (PARTITION BY "user") AS cohort_date
    FROM {{ timed_history }}
    WHERE "user" IS NOT NULL AND NOT is_bot
),
cohorts AS (SELECT cohort_date, count(DISTINCT "user") AS cohort_size FROM visits GROUP BY ALL)
SELECT cohort_date, (event_date - cohort_date)::INT AS day_offset,
       count(DISTINCT "user") AS active_editors, cohort_size,
       active_editors / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, event_date, cohort_size
