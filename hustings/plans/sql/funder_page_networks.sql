-- uses: funder_paths
WITH members AS (SELECT funding_entity, min(other) AS network FROM funder_paths GROUP BY ALL)
SELECT * FROM members
JOIN (
    SELECT network, count(DISTINCT funding_entity) AS network_funders,
        count(DISTINCT page_id) AS network_pages, count(*) AS network_ads,
        CAST(coalesce(sum(spend_upper), 0) AS BIGINT) AS network_spend
    FROM ads JOIN members USING (funding_entity)
    GROUP BY network
) USING (network)
