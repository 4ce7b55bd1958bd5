-- uses: labelled_ads
SELECT funding_entity, CAST(sum(spend_upper) AS BIGINT) AS spend, count(*) AS ad_count,
    count(*) FILTER (active) AS active_ads,
    count(DISTINCT page_id) AS page_count,
    count(DISTINCT [
        creative_body, creative_link_caption, creative_link_description, creative_link_title
    ]) AS creative_count,
    min(delivery_start_time) AS first_start, max(delivery_start_time) AS last_start,
    bool_or(affiliation_party IS NOT NULL OR affiliation_brexit IS NOT NULL) AS labelled
FROM labelled_ads
WHERE funding_entity IS NOT NULL
GROUP BY funding_entity
HAVING spend > 10000
