SELECT * FROM {{ history_gold }}
UNION ALL
(WITH events AS {{ all_timed_events }} SELECT * FROM {{ gold_of_events }})
