SELECT partition_no, offset_no, doc IS NOT NULL AS is_readable,
       id, namespace, "timestamp", log_id, bot, minor, patrolled
FROM {{ messages }}
