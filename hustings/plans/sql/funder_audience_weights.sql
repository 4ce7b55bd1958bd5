-- uses: labelled_ads
-- The profiles that similar_audience_funders compares.
SELECT funding_entity, age, gender, sum(coalesce(mean_impressions, 0) * percentage) AS weight
FROM labelled_ads JOIN ad_demographics ON ad_id = id
WHERE funding_entity IS NOT NULL
GROUP BY ALL
