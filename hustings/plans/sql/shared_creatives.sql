-- uses: labelled_ads
SELECT id AS first_ad_id, creative_body, funding_entity AS first_funder,
    delivery_start_time AS first_start,
    count(*) OVER same_body AS ad_count,
    count(DISTINCT funding_entity) OVER same_body AS funder_count,
    count(DISTINCT affiliation_party) OVER same_body AS party_count
FROM labelled_ads
WHERE funding_entity IS NOT NULL AND creative_body != ''
WINDOW same_body AS (PARTITION BY creative_body)
QUALIFY funder_count > 1
    AND row_number() OVER (same_body ORDER BY delivery_start_time NULLS LAST, id) = 1
