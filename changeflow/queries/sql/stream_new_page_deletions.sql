WITH timed AS {{ timed_messages }}
SELECT DISTINCT wiki, title,
       make_timestamp(creation."timestamp" * 1000000) AS created_at,
       make_timestamp(deletion."timestamp" * 1000000) AS deleted_at,
       deletion."timestamp" - creation."timestamp" AS lifetime_seconds
FROM timed creation JOIN timed deletion USING (wiki, title)
WHERE creation.type = 'new'
    AND deletion.type = 'log' AND deletion.log_type = 'delete' AND deletion.log_action = 'delete'
    AND lifetime_seconds BETWEEN 0 AND 3600
