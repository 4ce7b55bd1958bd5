-- uses: entries
-- The entries with an ad id, as typed columns.
SELECT response_id, list_pos, batch_id, search_term, captured_at, id,
    try_strptime(left(entry ->> 'ad_creation_time', 19), '%Y-%m-%dT%H:%M:%S')
        AT TIME ZONE 'UTC' AS creation_time,
    entry ->> 'ad_creative_body' AS creative_body,
    entry ->> 'ad_creative_link_caption' AS creative_link_caption,
    entry ->> 'ad_creative_link_description' AS creative_link_description,
    entry ->> 'ad_creative_link_title' AS creative_link_title,
    try_strptime(left(entry ->> 'ad_delivery_start_time', 19), '%Y-%m-%dT%H:%M:%S')
        AT TIME ZONE 'UTC' AS delivery_start_time,
    try_strptime(left(entry ->> 'ad_delivery_stop_time', 19), '%Y-%m-%dT%H:%M:%S')
        AT TIME ZONE 'UTC' AS delivery_stop_time,
    entry ->> 'currency' AS currency,
    'https://ads.example/?id=' || id AS snapshot_url,
    entry ->> 'page_id' AS page_id,
    entry ->> 'page_name' AS page_name,
    entry ->> 'funding_entity' AS funding_entity,
    TRY_CAST(regexp_extract(entry ->> '$.spend.lower_bound', '^-?[0-9]+$') AS BIGINT)
        AS spend_lower,
    TRY_CAST(regexp_extract(entry ->> '$.spend.upper_bound', '^-?[0-9]+$') AS BIGINT)
        AS spend_upper,
    TRY_CAST(regexp_extract(entry ->> '$.impressions.lower_bound', '^-?[0-9]+$') AS BIGINT)
        AS impressions_lower,
    TRY_CAST(regexp_extract(entry ->> '$.impressions.upper_bound', '^-?[0-9]+$') AS BIGINT)
        AS impressions_upper,
    list_filter(
        list_transform(json_extract(entry, '$.region_distribution[*]'), lambda s: {
            'region': s ->> 'region', 'percentage': TRY_CAST(s ->> 'percentage' AS DOUBLE)
        }),
        lambda s: s.region IS NOT NULL AND isfinite(s.percentage)
    ) AS regions,
    list_filter(
        list_transform(json_extract(entry, '$.demographic_distribution[*]'), lambda s: {
            'age': s ->> 'age',
            'gender': s ->> 'gender',
            'percentage': TRY_CAST(s ->> 'percentage' AS DOUBLE)
        }),
        lambda s: s.age IS NOT NULL AND s.gender IS NOT NULL AND isfinite(s.percentage)
    ) AS demographics
FROM entries
WHERE id IS NOT NULL
