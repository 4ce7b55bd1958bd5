WITH shares AS (
    SELECT ad_id, 'gender' AS aspect, sum(percentage) AS share
    FROM ad_demographics WHERE percentage > 0 GROUP BY ad_id, gender
    UNION ALL
    SELECT ad_id, 'age', sum(percentage)
    FROM ad_demographics WHERE percentage > 0 GROUP BY ad_id, age
    UNION ALL
    SELECT ad_id, 'region', sum(percentage)
    FROM ad_regions WHERE percentage > 0 GROUP BY ad_id, region
), narrow AS (
    SELECT ad_id, list(aspect) AS aspects
    FROM (
        SELECT ad_id, aspect FROM shares
        GROUP BY ALL
        HAVING round(max(share) / sum(share), 6) >= 0.9
    )
    GROUP BY ad_id
)
SELECT funding_entity, count(*) AS ad_count,
    count(*) FILTER (id IN (SELECT ad_id FROM shares)) AS measured_ads,
    count(*) FILTER ('gender' IN aspects) AS single_gender_ads,
    count(*) FILTER ('age' IN aspects) AS single_age_ads,
    count(*) FILTER ('region' IN aspects) AS single_region_ads,
    count(*) FILTER (len(aspects) = 3) AS microtargeted_ads
FROM ads LEFT JOIN narrow ON ad_id = id
GROUP BY funding_entity
