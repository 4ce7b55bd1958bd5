-- uses: responses, entries
SELECT response_id, CAST(NULL AS INTEGER) AS list_pos, batch_id, search_term,
    CASE WHEN page IS NULL THEN 'unreadable_body' WHEN failed THEN 'error_response'
        ELSE 'no_data' END AS reason,
    error_message AS detail
FROM responses
WHERE entries IS NULL
UNION ALL
SELECT response_id, list_pos, batch_id, search_term, 'no_ad_id', url FROM entries WHERE id IS NULL
