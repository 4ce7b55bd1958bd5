SELECT * EXCLUDE (uploaded) REPLACE (
    nullif(creative_body, '') AS creative_body,
    nullif(creative_link_caption, '') AS creative_link_caption,
    nullif(creative_link_description, '') AS creative_link_description,
    nullif(creative_link_title, '') AS creative_link_title,
    nullif(currency, '') AS currency,
    nullif(snapshot_url, '') AS snapshot_url,
    nullif(page_id, '') AS page_id,
    nullif(page_name, '') AS page_name,
    nullif(funding_entity, '') AS funding_entity
)
FROM ads
WHERE NOT uploaded
