-- uses: daily_facts
-- with: ads = drop_superseded
-- with: reporting_day = earlier_reporting_day
SELECT * FROM daily_facts
