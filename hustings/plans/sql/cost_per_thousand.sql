-- uses: daily_facts
SELECT funding_entity, affiliation_party, count(DISTINCT ad_id) AS ad_count,
    1000 * sum(spend_gbp_lower) / nullif(sum(impressions_upper), 0) AS cost_low,
    1000 * sum(spend_gbp_mid) / nullif(sum(impressions_mid), 0) AS cost_mid,
    1000 * sum(spend_gbp_upper) / nullif(sum(impressions_lower), 0) AS cost_high
FROM daily_facts
WHERE spend_gbp_mid IS NOT NULL AND impressions_mid IS NOT NULL
GROUP BY ALL
