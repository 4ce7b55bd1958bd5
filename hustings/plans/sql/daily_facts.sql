-- uses: ad_days
SELECT ad_id, delivery_day, funding_entity, affiliation_party, affiliation_brexit, page_id,
    page_name,
    coalesce(spend_lower, spend_upper) / rate / days_running AS spend_gbp_lower,
    coalesce(spend_upper, spend_lower) / rate / days_running AS spend_gbp_upper,
    mean_spend / rate / days_running AS spend_gbp_mid,
    coalesce(d.impressions_lower, d.impressions_upper) / days_running AS impressions_lower,
    coalesce(d.impressions_upper, d.impressions_lower) / days_running AS impressions_upper,
    mean_impressions / days_running AS impressions_mid,
    batch_id
FROM ad_days d
WHERE reportable AND rate IS NOT NULL
