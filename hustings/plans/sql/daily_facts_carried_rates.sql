-- uses: ad_days
SELECT ad_id, delivery_day, funding_entity, affiliation_party, affiliation_brexit, page_id,
    page_name,
    coalesce(spend_lower, spend_upper) / coalesce(r.gbp_value, 1) / days_running AS spend_gbp_lower,
    coalesce(spend_upper, spend_lower) / coalesce(r.gbp_value, 1) / days_running AS spend_gbp_upper,
    mean_spend / coalesce(r.gbp_value, 1) / days_running AS spend_gbp_mid,
    coalesce(d.impressions_lower, d.impressions_upper) / days_running AS impressions_lower,
    coalesce(d.impressions_upper, d.impressions_lower) / days_running AS impressions_upper,
    mean_impressions / days_running AS impressions_mid,
    batch_id, r.rate_date
FROM ad_days d
ASOF LEFT JOIN (SELECT * FROM exchange_rates WHERE gbp_value > 0 AND currency != 'GBP') r
    ON r.currency = d.currency AND d.delivery_day >= r.rate_date
WHERE reportable AND (d.currency = 'GBP' OR r.rate_date IS NOT NULL)
