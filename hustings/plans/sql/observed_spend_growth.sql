-- uses: observations
WITH steps AS (
    SELECT *, level - coalesce(lag(level) OVER (PARTITION BY id ORDER BY position), 0) AS step
    FROM (SELECT *, list_avg([spend_lower, spend_upper]) AS level FROM observations)
    WHERE reading = 'stored' AND level IS NOT NULL
)
SELECT batch_id, funding_entity, currency, count(DISTINCT id) AS ads_moved,
    coalesce(sum(step) FILTER (step > 0), 0) AS spend_added,
    coalesce(sum(-step) FILTER (step < 0), 0) AS spend_withdrawn
FROM steps
WHERE response_id IS NOT NULL AND step != 0
GROUP BY ALL
