-- uses: daily_facts
SELECT delivery_day, affiliation_party, keyword, count(*) AS ad_count,
    coalesce(sum(spend_gbp_mid), 0) AS spend_touching,
    coalesce(sum(spend_gbp_mid / coalesce(terms, 1)), 0) AS spend_shared
FROM daily_facts
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY ad_id) AS terms FROM ad_keywords) USING (ad_id)
GROUP BY ALL
