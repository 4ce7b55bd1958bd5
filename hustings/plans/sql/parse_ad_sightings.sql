-- uses: sightings
SELECT * EXCLUDE (regions, demographics),
    CAST(len(regions) AS INTEGER) AS region_count,
    CAST(len(demographics) AS INTEGER) AS demographic_count
FROM sightings
