-- The ids whose latest request did not answer them.
WITH attempts AS (
    SELECT qid, requested_at, label IS NOT NULL AS answered,
           count(label) OVER (PARTITION BY qid ORDER BY requested_at DESC, request_id DESC) AS later_answers
    FROM {{ asked }} LEFT JOIN {{ answers }} USING (request_id, requested_at, qid)
)
SELECT qid, count(*) FILTER (later_answers = 0) AS failures,
       max(requested_at) AS last_attempt_at,
       max(requested_at) FILTER (answered) AS last_success_at
FROM attempts
GROUP BY qid
HAVING failures > 0
