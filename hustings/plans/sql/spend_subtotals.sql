-- uses: daily_facts
SELECT CAST(grouping(month_start, affiliation_party, affiliation_brexit) AS INTEGER) AS level,
    month_start, affiliation_party, affiliation_brexit,
    sum(COLUMNS('^(spend_gbp|impressions)_')),
    count(DISTINCT ad_id) AS ad_count,
    count(DISTINCT funding_entity) AS funder_count
FROM (SELECT *, CAST(date_trunc('month', delivery_day) AS DATE) AS month_start FROM daily_facts)
GROUP BY CUBE (month_start, affiliation_party, affiliation_brexit)
HAVING count(*) > 0
