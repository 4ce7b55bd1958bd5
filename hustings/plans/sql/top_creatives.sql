-- uses: daily_facts
SELECT delivery_day, f.funding_entity, affiliation_party, affiliation_brexit,
    sum(COLUMNS('^(spend_gbp|impressions)_')),
    creative_body, creative_link_caption, creative_link_description, creative_link_title,
    min(snapshot_url) AS snapshot_url, min(page_id) AS page_id, min(page_name) AS page_name,
    count(DISTINCT ad_id) AS instances
FROM daily_facts f
JOIN (SELECT id, snapshot_url, COLUMNS('^creative_') FROM ads) ON id = ad_id
GROUP BY ALL
HAVING round(sum(spend_gbp_mid), 6) > 100
