-- uses: sightings
SELECT response_id, list_pos AS entry_pos, id AS ad_id,
    CAST(generate_subscripts(regions, 1) - 1 AS INTEGER) AS list_pos,
    unnest(regions, recursive := true), batch_id, false AS uploaded
FROM sightings
