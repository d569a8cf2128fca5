SELECT * FROM {{ lines_until_time_is_up }}
