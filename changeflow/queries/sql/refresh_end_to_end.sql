WITH events AS {{ timed_messages }}
SELECT * FROM {{ gold_of_events }}
