WITH marked AS (
    SELECT *, (label, "desc") IS DISTINCT FROM lag((label, "desc")) OVER in_order AS is_change
    FROM {{ answers }}
    WINDOW in_order AS (PARTITION BY qid ORDER BY requested_at, request_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER in_order AS version
    FROM marked
    WINDOW in_order AS (PARTITION BY qid ORDER BY requested_at, request_id)
)
SELECT qid, version, label, "desc", min(requested_at) AS valid_from,
       lead(min(requested_at)) OVER (PARTITION BY qid ORDER BY version) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY qid, version, label, "desc"
