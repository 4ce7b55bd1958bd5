-- uses: labelled_ads
-- Unicode lower-cases a sigma that ends a word to its final form, which DuckDB alone does not.
WITH documents AS (
    SELECT DISTINCT affiliation_party, creative_body FROM labelled_ads
    WHERE affiliation_party IS NOT NULL AND creative_body IS NOT NULL
), usage AS (
    SELECT affiliation_party, word, count(*) AS party_docs,
        CAST(sum(count(*)) OVER (PARTITION BY word) - count(*) AS BIGINT) AS other_docs
    FROM (
        SELECT affiliation_party, unnest(list_distinct(regexp_extract_all(
            lower(regexp_replace(creative_body, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '\pL+'
        ))) AS word
        FROM documents
    )
    GROUP BY affiliation_party, word
), scored AS (
    SELECT usage.*,
        ((party_docs + 1) / (total + 2))
            / ((other_docs + 1) / ((SELECT count(*) FROM documents) - total + 2)) AS lift
    FROM usage
    JOIN (SELECT affiliation_party, count(*) AS total FROM documents GROUP BY ALL)
        USING (affiliation_party)
    WHERE party_docs >= 5
)
SELECT affiliation_party,
    CAST(row_number() OVER (PARTITION BY affiliation_party ORDER BY round(lift, 6) DESC, word)
        AS INTEGER) AS word_rank,
    word, party_docs, other_docs, lift
FROM scored
QUALIFY word_rank <= 20
