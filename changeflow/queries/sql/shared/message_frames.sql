-- The frames that carry an event, with their data also free of newline escapes.
SELECT *,
       array_to_string([replace(part, '\n', '') FOR part IN string_split(data, '\\')], '\\') AS scrubbed
FROM {{ frames }}
WHERE event = 'message' AND data <> ''
