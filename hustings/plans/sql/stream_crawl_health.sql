-- uses: responses
SELECT to_timestamp(epoch_us(captured_at) // 900000000 * 900) AS window_start, batch_id,
    count(*) AS responses, count(*) FILTER (page IS NULL) AS unreadable,
    count(*) FILTER (failed) AS errors,
    CAST(coalesce(sum(len(entries)), 0) AS BIGINT) AS ad_entries
FROM responses
GROUP BY ALL
