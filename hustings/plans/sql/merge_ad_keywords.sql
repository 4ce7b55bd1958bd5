-- uses: entries
SELECT * FROM ad_keywords
UNION ALL
SELECT id, search_term, min(batch_id), false
FROM entries e
WHERE id IS NOT NULL
    AND NOT EXISTS (FROM ad_keywords k WHERE k.ad_id = e.id AND k.keyword = e.search_term)
GROUP BY id, search_term
