-- uses: ingest_polls, last_sightings
SELECT id, s.batch_id AS seen_batch_id,
    a.delivery_start_time AS stored_start, s.delivery_start_time AS seen_start,
    a.delivery_stop_time AS stored_stop, s.delivery_stop_time AS seen_stop
FROM last_sightings s
JOIN ingest_polls a USING (id)
WHERE stored_start IS DISTINCT FROM seen_start OR stored_stop IS DISTINCT FROM seen_stop
