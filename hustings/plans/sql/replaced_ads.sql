-- uses: ad_versions
-- The sighting that each new or changed ad ends up with.
SELECT * FROM ad_versions WHERE reading = 'stored' AND is_current AND response_id IS NOT NULL
