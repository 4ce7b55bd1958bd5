-- uses: daily_facts
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY week_start ORDER BY round(spend, 6) DESC, funding_entity)
            AS spend_rank
    FROM (
        SELECT CAST(date_trunc('week', delivery_day) AS DATE) AS week_start, funding_entity,
            affiliation_party, coalesce(sum(spend_gbp_mid), 0) AS spend
        FROM daily_facts
        WHERE funding_entity IS NOT NULL
        GROUP BY ALL
    )
)
SELECT r.*, p.spend_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.funding_entity = r.funding_entity AND p.week_start = r.week_start - 7
WHERE r.spend_rank <= 20
