-- Holds when the backlog is read as one batch, in which no event is behind the watermark.
WITH events AS {{ credible_messages }}
SELECT * FROM {{ gold_of_events }}
WHERE epoch(window_end_timestamp) <= (SELECT max("timestamp") - 600 FROM events)
