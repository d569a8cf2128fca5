WITH members AS (
    SELECT wiki, "user", count(*) OVER (PARTITION BY wiki) AS editors
    FROM change_history
    WHERE wiki IS NOT NULL AND "user" IS NOT NULL AND bot IS NOT TRUE
    GROUP BY wiki, "user"
)
SELECT a.wiki AS wiki_a, b.wiki AS wiki_b, count(*) AS shared_editors,
       count(*) / (a.editors + b.editors - count(*)) AS jaccard
FROM members a JOIN members b ON a."user" = b."user" AND a.wiki < b.wiki
GROUP BY a.wiki, b.wiki, a.editors, b.editors
