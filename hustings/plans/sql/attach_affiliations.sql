-- uses: labelled_ads
SELECT id, funding_entity, currency, affiliation_party, affiliation_brexit FROM labelled_ads
