SELECT ad_id, funding_entity, age, gender, percentage FROM ads JOIN ad_demographics ON ad_id = id
