SELECT partition_no, offset_no,
       CASE
           WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
           WHEN doc IS NULL THEN 'unreadable'
           WHEN "timestamp" IS NULL THEN 'no_time'
           WHEN "timestamp" NOT BETWEEN 0 AND 4102444799 THEN 'time_out_of_range'
           WHEN make_timestamp("timestamp" * 1000000) > broker_time + INTERVAL 600 SECOND THEN 'future'
           WHEN coalesce(wiki, '') = '' THEN 'no_wiki'
           WHEN coalesce(type, '') = '' THEN 'no_type'
       END AS reason,
       octet_length(value) AS value_bytes
FROM {{ messages }}
WHERE reason IS NOT NULL
