-- uses: daily_facts
SELECT affiliation_party,
    CAST(row_number() OVER (
        PARTITION BY affiliation_party ORDER BY round(spend, 6) DESC, first_ad_id
    ) AS INTEGER) AS spend_rank,
    * EXCLUDE (affiliation_party)
FROM (
    SELECT affiliation_party, COLUMNS('^creative_'),
        coalesce(sum(spend_gbp_mid), 0) AS spend,
        coalesce(sum(impressions_mid), 0) AS impressions,
        count(DISTINCT ad_id) AS instances, min(ad_id) AS first_ad_id,
        min(delivery_day) AS first_day, max(delivery_day) AS last_day
    FROM daily_facts JOIN ads ON id = ad_id
    GROUP BY ALL
)
QUALIFY spend_rank <= 10
