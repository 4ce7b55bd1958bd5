-- uses: entries
SELECT batch_id, id AS ad_id FROM entries WHERE id IS NOT NULL
