SELECT * FROM published_ads QUALIFY count(*) OVER (PARTITION BY id) > 1
