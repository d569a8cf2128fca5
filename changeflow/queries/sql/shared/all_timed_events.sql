-- The stored events and the messages together.
SELECT "timestamp", wiki, is_bot, type, 'history' AS origin FROM {{ timed_history }}
UNION ALL
SELECT "timestamp", wiki, is_bot, type, 'messages' FROM {{ timed_messages }}
