-- uses: large_funders
SELECT id, funding_entity, currency, spend FROM ads JOIN large_funders USING (funding_entity)
UNION ALL
SELECT id, funding_entity, currency, NULL FROM ads WHERE funding_entity IS NULL
