-- uses: resolve_affiliations
-- The ads with their funders' labels and the means of their known bounds.
SELECT ads.*, affiliation_party, affiliation_brexit,
    list_avg([spend_lower, spend_upper]) AS mean_spend,
    list_avg([impressions_lower, impressions_upper]) AS mean_impressions
FROM ads
LEFT JOIN resolve_affiliations USING (funding_entity)
