-- uses: ad_days
SELECT *, (
    SELECT max(rate_date) FROM exchange_rates r
    WHERE r.currency = lost.currency AND rate_date < delivery_day AND gbp_value > 0
) AS last_rate_date
FROM (
    SELECT currency, delivery_day, count(*) AS ad_count,
        sum(mean_spend / days_running) AS spend_mid,
        sum(mean_impressions / days_running) AS impressions_mid
    FROM ad_days
    WHERE reportable AND rate IS NULL
    GROUP BY ALL
) lost
