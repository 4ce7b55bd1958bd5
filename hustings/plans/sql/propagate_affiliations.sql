-- uses: funder_paths, resolve_affiliations
SELECT funding_entity, affiliation_party, other AS source_funder, hops
FROM (SELECT DISTINCT funding_entity FROM funder_paths)
LEFT JOIN (
    SELECT p.*, affiliation_party
    FROM funder_paths p
    JOIN resolve_affiliations l ON l.funding_entity = other AND affiliation_party IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.funding_entity ORDER BY hops, other) = 1
) USING (funding_entity)
