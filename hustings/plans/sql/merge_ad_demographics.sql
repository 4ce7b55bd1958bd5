-- uses: replaced_ads
SELECT * FROM ad_demographics WHERE ad_id NOT IN (SELECT id FROM replaced_ads)
UNION ALL
SELECT id, CAST(generate_subscripts(demographics, 1) - 1 AS INTEGER),
    unnest(demographics, recursive := true), batch_id, false
FROM replaced_ads
