SELECT * EXCLUDE (type) FROM (
    SELECT type, wiki, title, revision.new AS revision_id, "timestamp",
           length.new AS page_length, "user" AS last_user
    FROM change_history
    UNION ALL
    SELECT type, wiki, title, revision_new, "timestamp", length_new, "user" FROM {{ messages }}
)
WHERE type IN ('edit', 'new') AND wiki IS NOT NULL AND title IS NOT NULL AND revision_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY wiki, title
    ORDER BY revision_id DESC, "timestamp" DESC NULLS LAST,
             page_length DESC NULLS LAST, last_user DESC NULLS LAST) = 1
