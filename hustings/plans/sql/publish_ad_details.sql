SELECT 'demographic' AS kind, ad_id, list_pos, age AS label, gender, percentage, batch_id
FROM ad_demographics WHERE NOT uploaded
UNION ALL
SELECT 'region', ad_id, list_pos, region, NULL, percentage, batch_id
FROM ad_regions WHERE NOT uploaded
UNION ALL
SELECT 'keyword', ad_id, NULL, keyword, NULL, NULL, batch_id FROM ad_keywords WHERE NOT uploaded
