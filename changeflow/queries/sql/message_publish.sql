SELECT line_no AS offset_no, capture_id AS partition_no, 'wiki_changes' AS topic,
       encode(message_key) AS key, encode(json_payload) AS value,
       received_at AS broker_time, 0 AS broker_time_type
FROM {{ published }}
