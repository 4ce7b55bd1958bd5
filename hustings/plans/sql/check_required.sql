SELECT funding_entity, affiliation_party, affiliation_brexit
FROM funder_affiliations
WHERE funding_entity IS NULL
