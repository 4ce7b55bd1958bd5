-- uses: ad_versions, sightings, audit_poll_terms
-- The ads after the landed polls, decided one poll at a time, for each way of ingesting them.
WITH RECURSIVE deciding AS (
    SELECT id, start_time, row_number() OVER (ORDER BY id) AS step,
        id NOT IN (SELECT batch_id FROM audit_poll_terms WHERE NOT complete) AS complete
    FROM poll_batches
    WHERE active_only AND end_time IS NOT NULL AND id IN (SELECT batch_id FROM archive_pages)
), latest AS (
    SELECT *, unnest(IF(reading = 'stored', ['all', 'guarded'], ['finished'])) AS mode
    FROM ad_versions
    WHERE is_current AND reading != 'fresh'
), seen AS (
    SELECT DISTINCT id, batch_id FROM sightings
), states AS (
    SELECT mode, id, CAST(0 AS BIGINT) AS step,
        IF(response_id IS NULL, NULL, batch_id) AS replaced_in,
        batch_id, active, became_inactive, coalesce(uploaded, false) AS uploaded
    FROM latest
    UNION ALL
    SELECT mode, id, step + 1, replaced_in,
        IF(confirmed OR stopped, poll, batch_id),
        IF(confirmed OR stopped, confirmed, active),
        IF(stopped, start_time, became_inactive),
        uploaded AND NOT (confirmed OR stopped)
    FROM (
        SELECT s.*, d.id AS poll, d.start_time,
            coalesce(d.id >= s.replaced_in, true) AS applies,
            applies AND seen.id IS NOT NULL AS confirmed,
            applies AND seen.id IS NULL AND coalesce(s.active, true)
                AND (d.complete OR s.mode != 'guarded') AS stopped
        FROM states s
        JOIN deciding d ON d.step = s.step + 1
        LEFT JOIN seen ON seen.id = s.id AND seen.batch_id = d.id
    )
)
SELECT mode, id, creation_time, creative_body, creative_link_caption, creative_link_description,
    creative_link_title, delivery_start_time, delivery_stop_time, currency, snapshot_url, page_id,
    page_name, funding_entity, spend_lower, spend_upper, impressions_lower, impressions_upper,
    captured_at AS capture_date_time, s.batch_id, s.active, s.became_inactive, s.uploaded
FROM latest
JOIN states s USING (mode, id)
WHERE s.step = (SELECT count(*) FROM deciding)
