WITH days AS (
    SELECT fetch_id, fetched_at, d.key AS day, d.value AS quotes
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS response FROM rate_responses),
        json_each(response, '$.rates') d
    WHERE d.type = 'OBJECT'
), quotes AS (
    SELECT q.key AS currency, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS rate_date,
        TRY_CAST(q.value ->> '$' AS DOUBLE) AS gbp_value, fetch_id
    FROM days, json_each(quotes) q
    WHERE gbp_value > 0 AND isfinite(gbp_value) AND length(day) = 10
        AND CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) - rate_date BETWEEN 0 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY currency, rate_date ORDER BY fetched_at DESC, fetch_id DESC
    ) = 1
)
SELECT * FROM quotes
UNION ALL
SELECT currency, rate_date, gbp_value, NULL
FROM exchange_rates
ANTI JOIN quotes USING (currency, rate_date)
