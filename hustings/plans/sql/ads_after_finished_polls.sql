-- uses: ingested_ads
SELECT * EXCLUDE (mode) FROM ingested_ads WHERE mode = 'finished'
