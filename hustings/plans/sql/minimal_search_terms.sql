WITH RECURSIVE steps AS (
    SELECT CAST([] AS VARCHAR[]) AS chosen, CAST(0 AS BIGINT) AS new_ads
    UNION ALL (
        SELECT list_append(chosen, keyword), count(*)
        FROM (
            SELECT chosen, unnest(terms) AS keyword
            FROM steps
            JOIN (SELECT list(keyword) AS terms FROM ad_keywords GROUP BY ad_id)
                ON NOT list_has_any(terms, chosen)
        )
        GROUP BY chosen, keyword
        ORDER BY count(*) DESC, keyword
        LIMIT 1
    )
)
SELECT CAST(len(chosen) AS INTEGER) AS step, chosen[-1] AS keyword, new_ads,
    CAST(sum(new_ads) OVER (ORDER BY len(chosen)) AS BIGINT) AS covered_ads,
    covered_ads / (SELECT count(DISTINCT ad_id) FROM ad_keywords) AS covered_share
FROM steps
WHERE len(chosen) > 0
