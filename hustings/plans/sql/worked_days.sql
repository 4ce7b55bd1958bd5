-- uses: ad_days
-- The ad days with a quoted rate, and their lower bounds per day.
SELECT ad_id, delivery_day, days_running, delivery_start, delivery_end, currency, gbp_value,
    spend_lower, impressions_lower,
    spend_lower / gbp_value / days_running AS daily_spend_gbp,
    impressions_lower / days_running AS daily_impressions,
    funding_entity
FROM ad_days
WHERE gbp_value IS NOT NULL
