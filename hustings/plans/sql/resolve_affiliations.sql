SELECT funding_entity,
    max(l.affiliation_party) AS affiliation_party,
    max(l.affiliation_brexit) AS affiliation_brexit,
    count(*) AS label_rows,
    count(DISTINCT [l.affiliation_party, l.affiliation_brexit]) AS distinct_labels,
    count(DISTINCT l.affiliation_party) > 1 OR count(DISTINCT l.affiliation_brexit) > 1
        AS conflicting
FROM funder_affiliations l
WHERE funding_entity IS NOT NULL
GROUP BY funding_entity
