-- uses: drop_superseded
SELECT funding_entity, count(*) AS ad_count, count(*) FILTER (active) AS active_ads,
    CAST(coalesce(sum(spend_upper), 0) AS BIGINT) AS spend,
    funding_entity IS NOT NULL AND spend > 10000 AS is_large
FROM drop_superseded
GROUP BY funding_entity
