-- uses: compared_observations
SELECT response_id, list_pos, batch_id, id, status, changed_fields
FROM compared_observations
WHERE reading = 'stored' AND response_id IS NOT NULL
