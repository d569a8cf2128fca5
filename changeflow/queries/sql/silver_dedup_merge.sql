SELECT * FROM (
    SELECT meta.id AS meta_id, 'history' AS origin, message_key, "timestamp", wiki, type, "user"
    FROM change_history
    UNION ALL
    SELECT meta_id, 'messages', message_key, "timestamp", wiki, type, "user" FROM {{ messages }}
)
WHERE meta_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY meta_id ORDER BY origin, message_key, "timestamp", wiki, type, "user") = 1
