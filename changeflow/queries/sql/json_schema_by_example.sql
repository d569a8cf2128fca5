SELECT partition_no, offset_no, wiki, bot,
       CASE WHEN json_type(doc, '$.tags') = 'ARRAY' THEN doc ->> '$.tags[*]' END AS tags,
       doc ->> '$.log_params.target' AS target,
       TRY_CAST(regexp_extract(doc -> '$.log_params.file_bytes', '^-?[0-9]+$') AS BIGINT) AS file_bytes
FROM {{ messages }}
