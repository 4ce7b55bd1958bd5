-- uses: sightings
-- Each ad's last sighting, whether or not it changed anything.
SELECT * FROM sightings
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY batch_id DESC, response_id DESC, list_pos DESC
) = 1
