-- uses: reporting_day
SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
FROM (
    SELECT CAST(min(delivery_start_time) AT TIME ZONE 'UTC' AS DATE) AS first_day,
        coalesce(
            CAST(max(delivery_stop_time) AT TIME ZONE 'UTC' AS DATE) - 1,
            (SELECT as_of FROM reporting_day)
        ) AS last_day
    FROM ads
)
