-- uses: daily_facts
SELECT *,
    spend / nullif(sum(spend) OVER (PARTITION BY week_start), 0) AS spend_share,
    impressions / nullif(sum(impressions) OVER (PARTITION BY week_start), 0) AS impression_share
FROM (
    SELECT CAST(date_trunc('week', delivery_day) AS DATE) AS week_start, affiliation_brexit,
        count(DISTINCT funding_entity) AS funder_count,
        coalesce(sum(spend_gbp_mid), 0) AS spend,
        coalesce(sum(impressions_mid), 0) AS impressions
    FROM daily_facts
    GROUP BY ALL
)
