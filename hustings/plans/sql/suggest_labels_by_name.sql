-- uses: resolve_affiliations
-- DuckDB measures edits in bytes, so each pair's characters are first mapped to single bytes.
WITH labelled AS (
    SELECT * FROM resolve_affiliations
    WHERE affiliation_party IS NOT NULL OR affiliation_brexit IS NOT NULL
), pairs AS (
    SELECT f.funding_entity, l.funding_entity AS matched_name, affiliation_party,
        affiliation_brexit, lower(f.funding_entity) AS a, lower(l.funding_entity) AS b,
        array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide
    FROM (SELECT DISTINCT funding_entity FROM ads ANTI JOIN labelled USING (funding_entity)) f
    JOIN labelled l ON abs(length(f.funding_entity) - length(l.funding_entity)) <= 2
)
SELECT funding_entity, matched_name,
    CAST(levenshtein(
        translate(a, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(b, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS INTEGER) AS distance,
    affiliation_party, affiliation_brexit
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY funding_entity ORDER BY distance, matched_name) = 1
