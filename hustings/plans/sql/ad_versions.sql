-- uses: compared_observations
-- The observations that made a new version of their ad.
SELECT *,
    CAST(row_number() OVER by_ad AS INTEGER) AS version_no,
    lead(captured_at) OVER by_ad AS valid_to,
    lead(position) OVER by_ad IS NULL AS is_current
FROM compared_observations
WHERE status != 'unchanged'
WINDOW by_ad AS (PARTITION BY reading, id ORDER BY position)
