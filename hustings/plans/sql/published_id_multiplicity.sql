SELECT copies, count(*) AS id_count, copies > 1 AS blocks_refresh
FROM (SELECT count(*) AS copies FROM published_ads GROUP BY id)
GROUP BY copies
