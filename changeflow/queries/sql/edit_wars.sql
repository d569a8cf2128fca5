SELECT wiki, title, event_date,
       least(reverted_user, reverting_user) AS user_a,
       greatest(reverted_user, reverting_user) AS user_b,
       count(DISTINCT reverting_revision) FILTER (reverting_user < reverted_user) AS reverts_by_a,
       count(DISTINCT reverting_revision) FILTER (reverting_user > reverted_user) AS reverts_by_b
FROM {{ revert_pairs }}
GROUP BY ALL
HAVING reverts_by_a > 0 AND reverts_by_b > 0 AND reverts_by_a + reverts_by_b >= 3
