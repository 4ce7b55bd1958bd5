SELECT * FROM ad_demographics WHERE ad_id NOT IN (SELECT id FROM ads)
