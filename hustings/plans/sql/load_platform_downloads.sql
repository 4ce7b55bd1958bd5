WITH split AS (
    SELECT *, platform = 'search' AS weekly,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
        list_transform(raw, lambda f: nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
            AS f
    FROM platform_downloads
    QUALIFY line_no > min(line_no) OVER (PARTITION BY platform, downloaded_on)
), typed AS (
    SELECT platform, f[1] AS record_id,
        CAST(IF(weekly,
            try_strptime(regexp_extract(f[3], '^\d{4}-\d\d-\d\d$'), '%Y-%m-%d'),
            try_strptime(regexp_extract(f[5], '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')
        ) AS DATE) AS first_day,
        CAST(try_strptime(regexp_extract(f[6], '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y') AS DATE) AS stated,
        CASE WHEN weekly THEN least(first_day + 6, downloaded_on)
            WHEN f[6] IS NULL OR stated > downloaded_on THEN downloaded_on
            ELSE stated END AS last_day,
        IF(weekly, f[2], f[7]) AS advertiser, IF(weekly, f[4], f[2]) AS currency,
        TRY_CAST(regexp_extract(IF(weekly, f[5], f[3]), '^\d+(\.\d+)?$') AS DOUBLE) AS spend,
        TRY_CAST(regexp_extract(IF(weekly, NULL, f[4]), '^\d+$') AS BIGINT) AS impressions,
        downloaded_on, line_no
    FROM split
    WHERE platform IN ('search', 'video') AND array_to_string(raw, ',') = line
        AND len(f) >= IF(weekly, 5, 7)
)
SELECT * EXCLUDE (stated) FROM typed
WHERE record_id IS NOT NULL AND currency IS NOT NULL AND spend IS NOT NULL AND first_day <= last_day
QUALIFY row_number() OVER (
    PARTITION BY platform, record_id, IF(platform = 'search', first_day, NULL)
    ORDER BY downloaded_on DESC, line_no DESC
) = 1
