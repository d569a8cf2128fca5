WITH unsound AS (SELECT window_date FROM {{ audited_groups }} WHERE NOT agrees),
stored AS (
    SELECT make_timestamp(epoch_us(window_start_timestamp)) AS window_start_timestamp,
           make_timestamp(epoch_us(window_end_timestamp)) AS window_end_timestamp,
           wiki, is_bot, type, event_count
    FROM stored_gold
)
SELECT * FROM stored WHERE window_start_timestamp::DATE NOT IN (FROM unsound)
UNION ALL
SELECT * FROM {{ recount }} WHERE window_start_timestamp::DATE IN (FROM unsound)
