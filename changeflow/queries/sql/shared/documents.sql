-- Each message with its payload as JSON, which is null unless it is one whole object.
SELECT * EXCLUDE (text, broker_time),
       make_timestamp(epoch_us(broker_time)) AS broker_time,
       CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
FROM (SELECT *, try(decode(value)) AS text FROM change_messages)
