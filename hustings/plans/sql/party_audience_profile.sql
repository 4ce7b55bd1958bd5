-- uses: daily_facts
WITH groups AS (
    SELECT affiliation_party, age, gender,
        sum(coalesce(spend_gbp_mid, 0) * percentage) AS spend,
        sum(coalesce(impressions_mid, 0) * percentage) AS impressions
    FROM daily_facts JOIN ad_demographics USING (ad_id)
    GROUP BY ALL
)
SELECT *,
    impressions / nullif(sum(impressions) OVER (PARTITION BY affiliation_party), 0) AS share,
    share / nullif(
        sum(impressions) OVER (PARTITION BY age, gender) / nullif(sum(impressions) OVER (), 0), 0
    ) AS lift
FROM groups
