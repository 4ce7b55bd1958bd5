-- uses: ingested_ads
SELECT id, active, became_inactive, batch_id FROM ingested_ads WHERE mode = 'guarded'
