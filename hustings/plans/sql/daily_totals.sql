-- uses: daily_facts
SELECT delivery_day, funding_entity, affiliation_party, affiliation_brexit,
    sum(COLUMNS('^(spend_gbp|impressions)_'))
FROM daily_facts
GROUP BY ALL
