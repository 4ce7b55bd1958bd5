SELECT min(CAST(delivery_start_time AT TIME ZONE 'UTC' AS DATE)) AS first_start,
    max(CAST(delivery_stop_time AT TIME ZONE 'UTC' AS DATE)) AS last_stop
FROM ads
