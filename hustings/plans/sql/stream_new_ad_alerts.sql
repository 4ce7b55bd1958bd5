-- uses: sightings, resolve_affiliations
SELECT id, batch_id, captured_at, search_term, snapshot_url, page_name, funding_entity,
    affiliation_party, affiliation_brexit,
    funding_entity IS NOT NULL
        AND NOT EXISTS (FROM ads WHERE ads.funding_entity = s.funding_entity) AS new_funder
FROM sightings s
LEFT JOIN resolve_affiliations USING (funding_entity)
WHERE id NOT IN (SELECT id FROM ads)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, response_id, list_pos) = 1
