-- uses: daily_facts
SELECT delivery_day, funding_entity, affiliation_party, affiliation_brexit, region,
    sum(COLUMNS('^(spend_gbp|impressions)_') * coalesce(percentage, 1)),
    count(DISTINCT ad_id) AS ad_count
FROM daily_facts
LEFT JOIN ad_regions USING (ad_id)
GROUP BY ALL
