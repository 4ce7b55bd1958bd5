-- uses: ad_versions
SELECT id, version_no, status, changed_fields, batch_id, response_id, list_pos,
    funding_entity, spend_lower, spend_upper, impressions_lower, impressions_upper
FROM ad_versions
WHERE reading = 'fresh'
