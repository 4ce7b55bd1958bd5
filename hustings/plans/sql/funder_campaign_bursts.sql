-- uses: delivery_windows
WITH days AS (
    SELECT funding_entity, day, count(*) AS running,
        count(*) FILTER (day = delivery_start) AS started,
        day - CAST(row_number() OVER (PARTITION BY funding_entity ORDER BY day) AS INTEGER) AS burst
    FROM (
        SELECT funding_entity, delivery_start,
            delivery_start + CAST(unnest(range(days_running)) AS INTEGER) AS day
        FROM ads JOIN delivery_windows ON ad_id = id
    )
    GROUP BY funding_entity, day
)
SELECT funding_entity, min(day) AS burst_start, max(day) AS burst_end,
    CAST(sum(started) AS BIGINT) AS ad_count, max(running) AS peak_ads,
    first(day ORDER BY running DESC, day) AS peak_day
FROM days
GROUP BY funding_entity, burst
