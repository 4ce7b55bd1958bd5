-- uses: sightings
-- Each ad's stored row and sightings in order, under three readings of the input: all of it
-- ('stored'), with finished polls only ('finished'), and without the store ('fresh').
WITH stored AS (
    SELECT * EXCLUDE (capture_date_time), capture_date_time AS captured_at,
        coalesce((
            SELECT list({'region': region, 'percentage': percentage} ORDER BY list_pos)
            FROM ad_regions WHERE ad_id = ads.id
        ), []) AS regions,
        coalesce((
            SELECT list({'age': age, 'gender': gender, 'percentage': percentage} ORDER BY list_pos)
            FROM ad_demographics WHERE ad_id = ads.id
        ), []) AS demographics
    FROM ads
), readings AS (
    SELECT *, unnest(['stored', 'finished']) AS reading FROM stored
    UNION ALL BY NAME
    SELECT *, unnest(['stored', 'fresh']) AS reading FROM sightings
    UNION ALL BY NAME
    SELECT *, 'finished' AS reading FROM sightings
    WHERE batch_id IN (SELECT id FROM poll_batches WHERE end_time IS NOT NULL)
)
SELECT *,
    row_number() OVER (
        PARTITION BY reading, id ORDER BY response_id IS NOT NULL, batch_id, response_id, list_pos
    ) AS position
FROM readings
