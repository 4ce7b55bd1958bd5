-- uses: labelled_ads
WITH variants AS (
    SELECT page_id, COLUMNS('^creative_'), min(id) AS first_id, count(*) AS ads,
        coalesce(sum(mean_impressions), 0) AS shown
    FROM labelled_ads
    WHERE page_id IS NOT NULL AND creative_body IS NOT NULL
    GROUP BY ALL
)
SELECT min(first_id) OVER family AS family_id, page_id,
    CAST(sum(ads) OVER family AS BIGINT) AS ad_count,
    count(*) OVER family AS variant_count,
    sum(shown) OVER family AS impressions,
    first_id AS leading_ad_id, creative_link_title AS leading_title,
    shown / nullif(impressions, 0) AS leading_share
FROM variants
WINDOW family AS (PARTITION BY page_id, creative_body)
QUALIFY variant_count > 1 AND row_number() OVER (family ORDER BY shown DESC, first_id) = 1
