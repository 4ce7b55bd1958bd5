SELECT * FROM published_ads QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) = 1
