-- uses: seen_in_batch
SELECT id, funding_entity, active, became_inactive, batch_id
FROM ads
WHERE coalesce(active, true) AND id NOT IN (SELECT id FROM seen_in_batch)
