-- uses: daily_facts, day_spine
WITH grid AS (
    SELECT affiliation_party, day AS delivery_day
    FROM (SELECT DISTINCT affiliation_party FROM daily_facts)
    JOIN day_spine ON day BETWEEN (SELECT min(delivery_day) FROM daily_facts)
        AND (SELECT max(delivery_day) FROM daily_facts)
), daily AS (
    SELECT g.*, count(ad_id) AS ad_count, coalesce(sum(spend_gbp_mid), 0) AS spend
    FROM grid g
    LEFT JOIN daily_facts f ON f.delivery_day = g.delivery_day
        AND f.affiliation_party IS NOT DISTINCT FROM g.affiliation_party
    GROUP BY ALL
)
SELECT *,
    sum(spend) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS spend_7d,
    sum(spend) OVER by_day AS spend_to_date
FROM daily
WINDOW by_day AS (PARTITION BY affiliation_party ORDER BY delivery_day)
