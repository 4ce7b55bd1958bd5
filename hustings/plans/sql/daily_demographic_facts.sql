-- uses: ad_days
SELECT ad_id, delivery_day, funding_entity, l.affiliation_party, l.affiliation_brexit, page_id,
    page_name,
    spend_lower / rate * percentage / days_running AS spend_gbp_lower,
    spend_upper / rate * percentage / days_running AS spend_gbp_upper,
    (spend_lower + spend_upper) / 2 / rate * percentage / days_running AS spend_gbp_mid,
    d.impressions_lower * percentage / days_running AS impressions_lower,
    d.impressions_upper * percentage / days_running AS impressions_upper,
    (d.impressions_lower + d.impressions_upper) / 2 * percentage / days_running AS impressions_mid,
    age, gender
FROM ad_days d
JOIN ad_demographics USING (ad_id)
LEFT JOIN funder_affiliations l USING (funding_entity)
WHERE delivery_day > DATE '2019-08-24' AND rate IS NOT NULL
    AND capture_date_time > TIMESTAMPTZ '2019-01-01 00:00:00+00'
