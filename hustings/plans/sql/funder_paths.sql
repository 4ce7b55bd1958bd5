-- The fewest shared pages between each two funders that are connected at all.
WITH RECURSIVE pages_used AS (
    SELECT DISTINCT funding_entity, page_id FROM ads WHERE funding_entity IS NOT NULL
), links AS (
    SELECT DISTINCT a.funding_entity AS here, b.funding_entity AS there
    FROM pages_used a JOIN pages_used b USING (page_id)
), paths (funding_entity, other, hops) USING KEY (funding_entity, other) AS (
    SELECT DISTINCT funding_entity, funding_entity, 0 FROM pages_used
    UNION ALL
    SELECT DISTINCT p.funding_entity, there, p.hops + 1
    FROM paths p
    JOIN links ON here = p.other
    ANTI JOIN recurring.paths known
        ON known.funding_entity = p.funding_entity AND known.other = there
)
SELECT * FROM paths
