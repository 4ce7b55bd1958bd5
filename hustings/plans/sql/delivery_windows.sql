-- uses: reporting_day
SELECT id AS ad_id, delivery_start,
    CASE
        WHEN NOT active THEN IF(gone IS NULL, NULL, least(stop, gone))
        WHEN stop IS NULL OR stop > as_of THEN as_of
        ELSE stop
    END AS delivery_end,
    coalesce(active, true) AND (stop IS NULL OR stop > as_of) AS currently_running,
    delivery_end - delivery_start + 1 AS days_running,
    batch_id
FROM (
    SELECT *,
        CAST(delivery_start_time AT TIME ZONE 'UTC' AS DATE) AS delivery_start,
        CAST(delivery_stop_time AT TIME ZONE 'UTC' AS DATE) AS stop,
        CAST(became_inactive AT TIME ZONE 'UTC' AS DATE) AS gone,
        (SELECT as_of FROM reporting_day) AS as_of
    FROM ads
)
