-- uses: sightings, observations
SELECT s.response_id, s.list_pos, id,
    s.regions != o.regions AS regions_changed,
    s.demographics != o.demographics AS demographics_changed
FROM sightings s
JOIN observations o USING (id)
WHERE o.reading = 'stored' AND o.response_id IS NULL
