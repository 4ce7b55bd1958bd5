WITH sizes AS (
    SELECT keyword, count(*) AS keyword_ads, count(*) FILTER (terms = 1) AS exclusive_ads
    FROM (SELECT *, count(*) OVER (PARTITION BY ad_id) AS terms FROM ad_keywords)
    GROUP BY keyword
), pairs AS (
    SELECT a.keyword, b.keyword AS other_keyword, count(*) AS shared
    FROM ad_keywords a JOIN ad_keywords b ON a.ad_id = b.ad_id AND a.keyword != b.keyword
    GROUP BY ALL
)
SELECT s.keyword, other_keyword, s.keyword_ads, s.exclusive_ads, coalesce(shared, 0) AS shared_ads,
    coalesce(shared / (s.keyword_ads + o.keyword_ads - shared), 0) AS overlap
FROM sizes s
LEFT JOIN pairs p ON p.keyword = s.keyword
LEFT JOIN sizes o ON o.keyword = other_keyword
