-- uses: labelled_ads
WITH hosts AS (
    SELECT funding_entity, mean_impressions,
        regexp_replace(lower(trim(creative_link_caption, ' ')), '^https?://', '') AS address,
        regexp_extract(regexp_replace(address, '^www\.', ''), '^[^/?#:]*') AS domain
    FROM labelled_ads
)
SELECT domain, count(*) AS ad_count, count(DISTINCT funding_entity) AS funder_count,
    coalesce(sum(mean_impressions), 0) AS impressions,
    first(funding_entity ORDER BY funder_ads DESC, funding_entity) AS top_funder
FROM (
    SELECT *, count(funding_entity) OVER (PARTITION BY domain, funding_entity) AS funder_ads
    FROM hosts
    WHERE regexp_full_match(domain, '[a-z0-9-]+(\.[a-z0-9-]+)+')
)
GROUP BY domain
