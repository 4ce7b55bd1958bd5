-- uses: replaced_ads
SELECT * FROM ad_regions WHERE ad_id NOT IN (SELECT id FROM replaced_ads)
UNION ALL
SELECT id, CAST(generate_subscripts(regions, 1) - 1 AS INTEGER),
    unnest(regions, recursive := true), batch_id, false
FROM replaced_ads
