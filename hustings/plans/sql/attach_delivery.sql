-- uses: delivery_windows
SELECT id, funding_entity, currency, p.batch_id, w.* EXCLUDE (ad_id, batch_id)
FROM published_ads p JOIN delivery_windows w ON ad_id = id
