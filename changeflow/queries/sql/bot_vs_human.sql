SELECT is_bot, sum(event_count)::BIGINT AS total FROM {{ history_gold }} GROUP BY ALL
