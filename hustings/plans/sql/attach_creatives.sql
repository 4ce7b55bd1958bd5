-- uses: ad_days
SELECT ad_id, min(delivery_day) AS first_day, max(delivery_day) AS last_day, COLUMNS('^creative_')
FROM ad_days JOIN ads ON id = ad_id
WHERE reportable
GROUP BY ALL
