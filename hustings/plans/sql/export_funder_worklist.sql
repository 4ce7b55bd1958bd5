-- uses: resolve_affiliations
SELECT row_number() OVER (ORDER BY spend NULLS FIRST, funding_entity NULLS FIRST) AS line_no,
    spend, funding_entity, affiliation_party, affiliation_brexit
FROM (SELECT funding_entity, CAST(sum(spend_upper) AS BIGINT) AS spend FROM ads GROUP BY ALL)
LEFT JOIN resolve_affiliations USING (funding_entity)
