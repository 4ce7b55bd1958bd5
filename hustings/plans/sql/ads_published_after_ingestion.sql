-- uses: publish_ads
-- with: ads = ingest_polls
SELECT * FROM publish_ads
