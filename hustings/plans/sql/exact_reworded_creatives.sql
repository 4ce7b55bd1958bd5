-- uses: body_phrases
-- All pairs that reworded_creatives should find.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY first_ad_id) AS size FROM body_phrases)
SELECT a.first_ad_id AS ad_id_a, b.first_ad_id AS ad_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.phrase = b.phrase AND a.first_ad_id < b.first_ad_id
GROUP BY ad_id_a, ad_id_b, a.size, b.size
HAVING similarity >= 0.7
