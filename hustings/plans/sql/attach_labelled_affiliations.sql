SELECT id, funding_entity, currency, affiliation_party, affiliation_brexit
FROM ads
LEFT JOIN (
    FROM funder_affiliations WHERE coalesce(affiliation_party, affiliation_brexit) IS NOT NULL
) USING (funding_entity)
