SELECT partition_no, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       count(*) AS messages, last_offset - first_offset + 1 - messages AS missing_offsets,
       count(*) - count(value) AS null_values,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       make_timestamp(epoch_us(max(broker_time))) AS last_broker_time
FROM change_messages
GROUP BY partition_no
