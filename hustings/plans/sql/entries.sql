-- uses: responses
-- Each element of a sound response's data list, with the ad id that it holds, if any.
SELECT *,
    json_extract_string(entry, '$.ad_snapshot_url') AS url,
    TRY_CAST(regexp_extract(url, 'id=([0-9]+)&', 1) AS BIGINT) AS id
FROM (
    SELECT response_id, batch_id, search_term, captured_at, country, ad_type, ad_status,
        unnest(entries) AS entry,
        CAST(generate_subscripts(entries, 1) - 1 AS INTEGER) AS list_pos
    FROM responses
)
