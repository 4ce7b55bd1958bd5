-- uses: ad_days
SELECT ad_id, delivery_day, currency, rate AS gbp_value FROM ad_days WHERE rate IS NOT NULL
