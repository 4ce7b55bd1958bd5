-- uses: worked_days
SELECT ad_id, delivery_day, days_running, delivery_start, delivery_end, currency, gbp_value,
    age, gender, spend_lower, impressions_lower,
    daily_spend_gbp * percentage AS daily_spend_gbp,
    daily_impressions * percentage AS daily_impressions,
    funding_entity, affiliation_party, affiliation_brexit
FROM worked_days
JOIN ad_demographics USING (ad_id)
LEFT JOIN funder_affiliations USING (funding_entity)
WHERE delivery_start > DATE '2019-06-01' AND spend_lower > 0 AND funding_entity IS NOT NULL
    AND currency = 'GBP'
ORDER BY ad_id, delivery_day, age, gender, percentage,
    affiliation_party NULLS FIRST, affiliation_brexit NULLS FIRST
LIMIT 10
