WITH RECURSIVE claims AS (
    SELECT wiki, revision.new AS revision_id, revision.old AS named
    FROM change_history
    WHERE wiki IS NOT NULL AND revision.new IS NOT NULL
),
revisions AS (
    SELECT child.wiki, child.revision_id, max(parent.revision_id) AS parent
    FROM claims child
    LEFT JOIN claims parent
        ON child.wiki = parent.wiki AND child.named = parent.revision_id
        AND parent.revision_id < child.revision_id
    GROUP BY ALL
),
chains AS (
    SELECT wiki, revision_id, revision_id AS root_revision, 0::BIGINT AS depth
    FROM revisions WHERE parent IS NULL
    UNION ALL
    SELECT revisions.wiki, revisions.revision_id, root_revision, depth + 1
    FROM revisions JOIN chains ON revisions.wiki = chains.wiki AND parent = chains.revision_id
)
SELECT *, count(*) OVER (PARTITION BY wiki, root_revision) AS chain_size FROM chains
