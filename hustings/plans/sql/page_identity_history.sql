-- uses: sightings
SELECT page_id, page_name, funding_entity, min(captured_at) AS first_seen,
    max(captured_at) AS last_seen, count(DISTINCT id) AS ad_count,
    count(*) OVER (PARTITION BY page_id) AS identities
FROM (
    SELECT page_id, page_name, funding_entity, id, captured_at FROM sightings
    UNION ALL
    SELECT page_id, page_name, funding_entity, id, capture_date_time FROM ads
)
WHERE page_id IS NOT NULL AND page_name IS NOT NULL
GROUP BY page_id, page_name, funding_entity
QUALIFY identities > 1
