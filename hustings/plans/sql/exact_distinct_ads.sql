-- uses: labelled_ads
-- The true counts that approx_distinct_ads estimates.
WITH seen AS (
    SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS poll_day, affiliation_party, ad_id
    FROM batch_ad_ids l
    JOIN poll_batches p ON p.id = l.batch_id
    LEFT JOIN labelled_ads a ON a.id = ad_id
)
SELECT poll_day, affiliation_party, count(*) AS sightings, count(DISTINCT ad_id) AS ads_day, (
    SELECT count(DISTINCT ad_id) FROM seen w
    WHERE w.affiliation_party IS NOT DISTINCT FROM s.affiliation_party
        AND s.poll_day - w.poll_day BETWEEN 0 AND 6
) AS ads_7d
FROM seen s
GROUP BY poll_day, affiliation_party
