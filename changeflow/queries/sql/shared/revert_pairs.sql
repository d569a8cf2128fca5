-- Every pair of rows in which edit b takes back edit a.
WITH edits AS (SELECT * FROM {{ timed_history }} WHERE type = 'edit')
SELECT a.wiki, a.title, b.event_date, b.is_bot,
       a.revision.new AS reverted_revision, b.revision.new AS reverting_revision,
       a."user" AS reverted_user, b."user" AS reverting_user,
       b."timestamp" - a."timestamp" AS seconds_between
FROM edits a
JOIN edits b ON a.wiki = b.wiki AND a.title = b.title AND b.revision.old = a.revision.new
WHERE a."user" <> b."user" AND b.length.new = a.length.old AND b.length.new <> a.length.new
