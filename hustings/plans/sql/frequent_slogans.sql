-- uses: body_phrases
SELECT phrase, CAST(sum(ads) AS BIGINT) AS ad_count
FROM body_phrases
GROUP BY phrase
HAVING ad_count * 100 >= (SELECT count(*) FROM ads)
