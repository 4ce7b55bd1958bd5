-- uses: daily_facts
-- The values from which approx_daily_spend_quantiles picks, in ascending order.
SELECT CAST(date_trunc('month', delivery_day) AS DATE) AS month_start, affiliation_party,
    list(spend_gbp_mid ORDER BY spend_gbp_mid) AS spend
FROM daily_facts
WHERE spend_gbp_mid IS NOT NULL
GROUP BY ALL
