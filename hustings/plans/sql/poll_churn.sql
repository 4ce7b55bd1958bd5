-- uses: entries
WITH log AS (
    SELECT * FROM (
        SELECT batch_id, ad_id FROM batch_ad_ids
        UNION ALL
        SELECT batch_id, id FROM entries WHERE id IS NOT NULL
    )
    WHERE batch_id IN (SELECT id FROM poll_batches)
), seen AS (
    SELECT batch_id, ad_id, count(*) AS sightings,
        batch_id = min(batch_id) OVER (PARTITION BY ad_id) AS is_first
    FROM log
    GROUP BY batch_id, ad_id
), deciding AS (
    SELECT id, lag(id) OVER (ORDER BY id) AS earlier
    FROM poll_batches
    WHERE active_only AND end_time IS NOT NULL
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT id, count(n.ad_id) AS continuing, count(o.ad_id) - count(n.ad_id) AS vanished
    FROM deciding
    LEFT JOIN seen o ON o.batch_id = earlier
    LEFT JOIN seen n ON n.batch_id = id AND n.ad_id = o.ad_id
    GROUP BY id
)
SELECT id AS batch_id, CAST(coalesce(sum(sightings), 0) AS BIGINT) AS sightings,
    count(ad_id) AS ads_seen, count(*) FILTER (is_first) AS first_seen, continuing, vanished
FROM poll_batches
LEFT JOIN seen ON seen.batch_id = id
LEFT JOIN compared USING (id)
GROUP BY id, continuing, vanished
