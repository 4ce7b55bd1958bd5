-- The distinct three-word phrases of each distinct body.
SELECT first_ad_id, ads, unnest(list_distinct(
    list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))
)) AS phrase
FROM (
    SELECT min(id) AS first_ad_id, count(*) AS ads,
        regexp_extract_all(lower(creative_body), '\pL+') AS words
    FROM ads
    GROUP BY creative_body
)
