-- uses: daily_facts
WITH daily AS (
    SELECT funding_entity, delivery_day, affiliation_party, coalesce(sum(spend_gbp_mid), 0) AS spend
    FROM daily_facts
    WHERE funding_entity IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(spend), 0) / 7 FROM daily e
        WHERE e.funding_entity = d.funding_entity
            AND d.delivery_day - e.delivery_day BETWEEN 1 AND 7
    ) AS baseline
    FROM daily d
)
SELECT *, spend / nullif(baseline, 0) AS ratio
FROM compared
WHERE delivery_day >= DATE '2019-09-01'
    AND round(spend, 6) > 100 AND round(spend, 6) > round(3 * baseline, 6)
