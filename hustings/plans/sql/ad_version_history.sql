-- uses: ad_versions
SELECT id, version_no, captured_at AS valid_from, valid_to, is_current, batch_id, changed_fields,
    funding_entity, page_name, spend_lower, spend_upper, impressions_lower, impressions_upper
FROM ad_versions
WHERE reading = 'stored'
