WITH events AS {{ timed_history }}
SELECT * FROM {{ gold_of_events }}
