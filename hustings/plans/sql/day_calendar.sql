-- uses: day_spine, delivery_windows
SELECT day,
    (SELECT count(*) FROM delivery_windows WHERE delivery_start = day) AS ads_started,
    (SELECT count(*) FROM delivery_windows WHERE day BETWEEN delivery_start AND delivery_end)
        AS ads_running
FROM day_spine
