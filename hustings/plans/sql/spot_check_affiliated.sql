-- uses: worked_days
SELECT d.*, affiliation_party, affiliation_brexit
FROM worked_days d
LEFT JOIN funder_affiliations USING (funding_entity)
WHERE delivery_start > DATE '2019-06-01' AND spend_lower > 0 AND funding_entity IS NOT NULL
ORDER BY ad_id, delivery_day, affiliation_party NULLS FIRST, affiliation_brexit NULLS FIRST
LIMIT 10
