SELECT id, funding_entity, active, became_inactive, batch_id
FROM ads
WHERE id IN (
    SELECT ad_id FROM batch_ad_ids l WHERE l.batch_id = (SELECT max(batch_id) FROM batch_ad_ids)
)
