-- Each feed line with the time at which its capture began.
SELECT capture_id, line_no, line_text,
       make_timestamp(epoch_us(received_at)) AS received_at,
       make_timestamp(epoch_us(arg_min(received_at, line_no) OVER (PARTITION BY capture_id))) AS started_at
FROM feed_lines
