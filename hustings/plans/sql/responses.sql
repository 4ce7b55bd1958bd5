-- Each distinct response with its body as a JSON object, or null if it is not one.
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS valid FROM archive_pages
), objects AS (
    SELECT * EXCLUDE (valid), CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS page
    FROM documents
)
SELECT *,
    coalesce(json_type(page, '$.error') != 'NULL', false) AS failed,
    json_extract_string(page, '$.error.message') AS error_message,
    CASE WHEN NOT failed AND json_type(page, '$.data') = 'ARRAY'
        THEN json_extract(page, '$.data[*]') END AS entries
FROM objects
