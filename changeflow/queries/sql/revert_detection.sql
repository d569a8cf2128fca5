SELECT wiki, title, reverted_revision, reverting_revision,
       min(reverted_user) AS reverted_user, min(reverting_user) AS reverting_user,
       min(seconds_between) AS seconds_between, bool_or(is_bot) AS by_bot
FROM {{ revert_pairs }}
GROUP BY ALL
