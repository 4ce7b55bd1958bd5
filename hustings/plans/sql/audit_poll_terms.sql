-- uses: responses
WITH fetched AS (
    SELECT batch_id, search_term,
        count(*) AS responses,
        count(*) FILTER (page IS NULL) AS unreadable,
        count(*) FILTER (failed) AS errors,
        CAST(coalesce(sum(len(entries)), 0) AS BIGINT) AS ad_entries,
        max(error_message) AS error_message,
        errors = 0 AND bool_and(
            page IS NOT NULL AND json_extract_string(page, '$.paging.next') IS NULL
        ) FILTER (is_last) AS complete
    FROM (
        SELECT *,
            response_id = max(response_id) OVER (PARTITION BY batch_id, search_term, crawl_id)
                AS is_last
        FROM responses
    )
    GROUP BY batch_id, search_term
), skipped AS (
    SELECT id, unnest(search_terms) AS term
    FROM poll_batches
    WHERE id IN (SELECT batch_id FROM fetched)
    EXCEPT
    SELECT batch_id, search_term FROM fetched
)
SELECT * FROM fetched
UNION ALL
SELECT id, term, 0, 0, 0, 0, NULL, false FROM skipped WHERE term IS NOT NULL
