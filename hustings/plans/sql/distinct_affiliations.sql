SELECT DISTINCT funding_entity, affiliation_party, affiliation_brexit FROM funder_affiliations
