-- uses: observations
-- Each observation with the fields in which it differs from the one before.
SELECT *,
    CASE WHEN position = 1 THEN 'new' WHEN changed_fields IS NULL THEN 'unchanged'
        ELSE 'changed' END AS status
FROM (
    SELECT n.*, CASE WHEN n.position > 1 THEN nullif(concat_ws(',',
        IF(n.creative_body IS DISTINCT FROM o.creative_body, 'creative_body', NULL),
        IF(n.creative_link_caption IS DISTINCT FROM o.creative_link_caption,
            'creative_link_caption', NULL),
        IF(n.creative_link_description IS DISTINCT FROM o.creative_link_description,
            'creative_link_description', NULL),
        IF(n.creative_link_title IS DISTINCT FROM o.creative_link_title,
            'creative_link_title', NULL),
        IF(n.currency IS DISTINCT FROM o.currency, 'currency', NULL),
        IF(n.snapshot_url IS DISTINCT FROM o.snapshot_url, 'snapshot_url', NULL),
        IF(n.page_id IS DISTINCT FROM o.page_id, 'page_id', NULL),
        IF(n.page_name IS DISTINCT FROM o.page_name, 'page_name', NULL),
        IF(n.funding_entity IS DISTINCT FROM o.funding_entity, 'funding_entity', NULL),
        IF(n.spend_lower IS DISTINCT FROM o.spend_lower, 'spend_lower', NULL),
        IF(n.spend_upper IS DISTINCT FROM o.spend_upper, 'spend_upper', NULL),
        IF(n.impressions_lower IS DISTINCT FROM o.impressions_lower, 'impressions_lower', NULL),
        IF(n.impressions_upper IS DISTINCT FROM o.impressions_upper, 'impressions_upper', NULL),
        IF(n.regions != o.regions, 'regions', NULL),
        IF(n.demographics != o.demographics, 'demographics', NULL)
    ), '') END AS changed_fields
    FROM observations n
    LEFT JOIN observations o
        ON o.reading = n.reading AND o.id = n.id AND o.position = n.position - 1
)
