WITH deciding AS (
    SELECT id, start_time, row_number() OVER (ORDER BY id) AS poll_no
    FROM poll_batches
    WHERE active_only AND end_time IS NOT NULL AND id <= (SELECT max(batch_id) FROM batch_ad_ids)
), spells AS (
    SELECT ad_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
        count(DISTINCT batch_id) AS poll_count, count(*) AS sightings,
        arg_min(start_time, poll_no) AS started_at, max(poll_no) AS last_poll_no
    FROM (
        SELECT *, poll_no - dense_rank() OVER (PARTITION BY ad_id ORDER BY poll_no) AS spell
        FROM batch_ad_ids JOIN deciding ON id = batch_id
    )
    GROUP BY ad_id, spell
)
SELECT ad_id,
    CAST(row_number() OVER (PARTITION BY ad_id ORDER BY first_batch_id) AS INTEGER) AS spell_no,
    funding_entity, first_batch_id, last_batch_id, poll_count, sightings, started_at,
    d.start_time AS ended_at
FROM spells
LEFT JOIN deciding d ON d.poll_no = last_poll_no + 1
LEFT JOIN ads ON ads.id = ad_id
