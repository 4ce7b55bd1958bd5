SELECT * EXCLUDE (uploaded)
FROM (
    SELECT * FROM ads WHERE NOT uploaded
    UNION ALL BY NAME
    SELECT *, true AS uploaded FROM published_ads
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, uploaded) = 1
