-- uses: labelled_ads
WITH evidence AS (
    SELECT page_id, funding_entity, affiliation_party, count(*) AS funder_ads,
        CAST(sum(count(*)) OVER (PARTITION BY page_id) AS BIGINT) AS named_ads
    FROM labelled_ads
    WHERE funding_entity IS NOT NULL
    GROUP BY page_id, funding_entity, affiliation_party
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, funding_entity) = 1
)
SELECT id AS ad_id, page_id, e.funding_entity AS likely_funder, affiliation_party,
    coalesce(funder_ads, 0) AS funder_ads, coalesce(named_ads, 0) AS named_ads
FROM ads
LEFT JOIN evidence e USING (page_id)
WHERE ads.funding_entity IS NULL
