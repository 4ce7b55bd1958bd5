SELECT rule, ad_id, funding_entity, count(*) AS row_count
FROM (
    SELECT 'repeated_id' AS rule, id AS ad_id, CAST(NULL AS VARCHAR) AS funding_entity
    FROM published_ads QUALIFY count(*) OVER (PARTITION BY id) > 1
    UNION ALL
    SELECT 'orphan_region', ad_id, NULL FROM ad_regions ANTI JOIN ads ON id = ad_id
    UNION ALL
    SELECT 'orphan_demographic', ad_id, NULL FROM ad_demographics ANTI JOIN ads ON id = ad_id
    UNION ALL
    SELECT 'bounds_reversed', id, NULL FROM ads
    WHERE spend_lower > spend_upper OR impressions_lower > impressions_upper
    UNION ALL
    SELECT 'stop_before_start', id, NULL FROM ads WHERE delivery_stop_time < delivery_start_time
    UNION ALL
    SELECT 'missing_funder', NULL, NULL FROM funder_affiliations WHERE funding_entity IS NULL
    UNION ALL
    SELECT 'bad_party', NULL, funding_entity FROM funder_affiliations
    WHERE affiliation_party
        NOT IN ('conservative', 'labour', 'libdem', 'green', 'brexit', 'snp', 'plaid')
    UNION ALL
    SELECT 'bad_stance', NULL, funding_entity FROM funder_affiliations
    WHERE affiliation_brexit NOT IN ('leave', 'remain', 'neutral')
)
GROUP BY ALL
