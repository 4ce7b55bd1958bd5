-- uses: worked_days
SELECT * EXCLUDE (funding_entity)
FROM worked_days
WHERE delivery_start > DATE '2019-11-01'
ORDER BY ad_id, delivery_day
LIMIT 10
