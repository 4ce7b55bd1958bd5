-- uses: daily_totals
-- with: ads = ads_after_finished_polls
SELECT * FROM daily_totals
