-- uses: daily_facts
-- with: ads = publish_ads
SELECT * FROM daily_facts
