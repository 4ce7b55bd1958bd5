-- uses: ad_days, distinct_affiliations
SELECT ad_id, delivery_day, funding_entity, l.affiliation_party, l.affiliation_brexit, page_id,
    page_name,
    spend_lower / rate / days_running AS spend_gbp_lower,
    spend_upper / rate / days_running AS spend_gbp_upper,
    (spend_lower + spend_upper) / 2 / rate / days_running AS spend_gbp_mid,
    d.impressions_lower / days_running AS impressions_lower,
    d.impressions_upper / days_running AS impressions_upper,
    (d.impressions_lower + d.impressions_upper) / 2 / days_running AS impressions_mid
FROM ad_days d
LEFT JOIN distinct_affiliations l USING (funding_entity)
WHERE reportable AND rate IS NOT NULL AND capture_date_time > TIMESTAMPTZ '2019-11-25 00:00:00+00'
