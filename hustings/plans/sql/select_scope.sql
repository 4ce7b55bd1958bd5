-- uses: entries
SELECT response_id, list_pos, batch_id, search_term, e.id,
    entry ->> 'page_id' AS page_id,
    entry ->> 'funding_entity' AS funding_entity
FROM (SELECT *, entry ->> '$.publisher_platforms[*]' AS platforms FROM entries) e
JOIN poll_batches p ON p.id = e.batch_id
WHERE e.id IS NOT NULL
    AND country = 'GB' AND ad_type = 'POLITICAL_AND_ISSUE_ADS' AND ad_status = 'ACTIVE'
    AND list_contains(p.search_terms, search_term)
    AND (len(platforms) = 0
        OR list_has_any(platforms, ['FEED', 'PHOTOS', 'NETWORK', 'CHAT', 'STORIES']))
