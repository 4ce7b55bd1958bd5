WITH labelled AS (
    SELECT * FROM funder_affiliations
    WHERE affiliation_party IS NOT NULL OR affiliation_brexit IS NOT NULL
), passing AS (
    SELECT way FROM (
        SELECT 'plain' AS way, funding_entity, spend_upper FROM ads
        UNION ALL
        SELECT 'all_rows', funding_entity, spend_upper
        FROM ads LEFT JOIN funder_affiliations USING (funding_entity)
        UNION ALL
        SELECT 'labelled_rows', funding_entity, spend_upper
        FROM ads LEFT JOIN labelled USING (funding_entity)
        UNION ALL
        SELECT 'with_label', funding_entity, spend_upper
        FROM ads SEMI JOIN labelled USING (funding_entity)
    )
    GROUP BY way, funding_entity
    HAVING sum(spend_upper) > 10000
)
SELECT count(*) FILTER (way = 'plain') AS plain_count,
    count(*) FILTER (way = 'all_rows') AS all_rows_count,
    count(*) FILTER (way = 'labelled_rows') AS labelled_rows_count,
    count(*) FILTER (way = 'with_label') AS with_label_count
FROM passing
