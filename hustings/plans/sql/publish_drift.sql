-- uses: drop_superseded
WITH same_content AS (
    SELECT * EXCLUDE (batch_id, active, became_inactive, uploaded) FROM ads
    INTERSECT
    SELECT * EXCLUDE (batch_id, active, became_inactive) FROM drop_superseded
)
SELECT * FROM (
    SELECT id,
        CASE
            WHEN p.id IS NULL THEN 'unpublished'
            WHEN a.id IS NULL THEN 'unknown'
            WHEN a.id NOT IN (SELECT id FROM same_content) THEN 'content'
            WHEN a.active IS DISTINCT FROM p.active
                OR a.became_inactive IS DISTINCT FROM p.became_inactive THEN 'activity'
            WHEN a.batch_id != p.batch_id THEN 'batch_only'
        END AS state,
        a.batch_id AS stored_batch_id, p.batch_id AS published_batch_id, uploaded
    FROM ads a
    FULL JOIN drop_superseded p USING (id)
)
WHERE state IS NOT NULL
