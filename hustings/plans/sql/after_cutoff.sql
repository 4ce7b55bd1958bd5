-- uses: ad_days
SELECT ad_id, min(delivery_day) AS first_day, max(delivery_day) AS last_day
FROM ad_days
WHERE delivery_day > DATE '2019-08-24'
GROUP BY ad_id
