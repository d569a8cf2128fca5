SELECT partition_no, offset_no, bot, is_bot FROM {{ messages }}
