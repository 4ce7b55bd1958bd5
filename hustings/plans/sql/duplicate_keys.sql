SELECT id, count(*) AS copies FROM published_ads GROUP BY id HAVING copies > 1
