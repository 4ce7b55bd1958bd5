-- uses: labelled_ads, delivery_windows
SELECT *,
    product((at_risk - stopped) / at_risk)
        OVER (PARTITION BY affiliation_party ORDER BY days_running) AS survival
FROM (
    SELECT affiliation_party, days_running,
        CAST(sum(count(*)) OVER (PARTITION BY affiliation_party ORDER BY days_running DESC)
            AS BIGINT) AS at_risk,
        count(*) FILTER (NOT currently_running) AS stopped,
        count(*) FILTER (currently_running) AS still_running
    FROM labelled_ads JOIN delivery_windows ON ad_id = id
    WHERE days_running >= 1
    GROUP BY affiliation_party, days_running
)
