SELECT id, funding_entity, currency, capture_date_time
FROM ads
WHERE capture_date_time > TIMESTAMPTZ '2019-11-25 00:00:00+00'
