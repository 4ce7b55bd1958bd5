-- uses: ad_days
SELECT ad_id, delivery_day, currency FROM ad_days
