WITH terms AS (
    SELECT keyword, min(id) AS term_batch_id,
        regexp_extract_all(lower(keyword), '[\pL\p{Nd}]+') AS wanted
    FROM (SELECT id, unnest(search_terms) AS keyword FROM poll_batches)
    GROUP BY keyword
), texts AS (
    SELECT id AS ad_id, funding_entity, regexp_extract_all(lower(unnest([
        creative_body, creative_link_caption, creative_link_description, creative_link_title
    ])), '[\pL\p{Nd}]+') AS words
    FROM ads
), counted AS (
    SELECT ad_id, keyword, term_batch_id, funding_entity, sum(len(list_filter(
        range(1, len(words) + 1), lambda i: words[i:i + len(wanted) - 1] = wanted
    )))::BIGINT AS mentions
    FROM texts JOIN terms ON list_contains(words, wanted[1])
    GROUP BY ALL
)
SELECT ad_id, keyword, mentions,
    EXISTS (FROM ad_keywords k WHERE k.ad_id = c.ad_id AND k.keyword = c.keyword) AS recorded,
    term_batch_id, funding_entity
FROM counted c
WHERE mentions > 0
