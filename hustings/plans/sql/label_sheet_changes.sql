-- uses: resolve_affiliations, sheet_affiliations, daily_facts
SELECT funding_entity, o.affiliation_party AS old_party, n.affiliation_party AS new_party,
    o.affiliation_brexit AS old_stance, n.affiliation_brexit AS new_stance,
    coalesce(spend, 0) AS spend_gbp_mid
FROM resolve_affiliations o
FULL JOIN sheet_affiliations n USING (funding_entity)
LEFT JOIN (SELECT funding_entity, sum(spend_gbp_mid) AS spend FROM daily_facts GROUP BY ALL)
    USING (funding_entity)
WHERE old_party IS DISTINCT FROM new_party OR old_stance IS DISTINCT FROM new_stance
