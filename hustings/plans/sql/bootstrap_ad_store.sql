-- uses: sightings, last_sightings
SELECT 'ads' AS table_name, count(*) AS row_count FROM last_sightings
UNION ALL
SELECT 'ad_regions', count(*) FROM (SELECT unnest(regions) FROM last_sightings)
UNION ALL
SELECT 'ad_demographics', count(*) FROM (SELECT unnest(demographics) FROM last_sightings)
UNION ALL
SELECT 'ad_keywords', count(DISTINCT (id, search_term)) FROM sightings
UNION ALL
SELECT 'batch_ad_ids', count(*) FROM sightings
UNION ALL
SELECT 'search_terms', count(DISTINCT term)
FROM (SELECT unnest(search_terms) AS term FROM poll_batches)
