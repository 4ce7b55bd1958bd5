SELECT id, funding_entity, currency, 'named_base' AS route
FROM ads WHERE funding_entity IS NOT NULL AND currency = 'GBP'
UNION ALL
SELECT id, funding_entity, currency, 'named_foreign'
FROM ads WHERE funding_entity IS NOT NULL AND currency != 'GBP'
UNION ALL
SELECT id, funding_entity, currency, 'undisclosed_base'
FROM ads WHERE funding_entity IS NULL AND currency = 'GBP'
