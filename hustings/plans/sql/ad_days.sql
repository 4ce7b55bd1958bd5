-- uses: labelled_ads, delivery_windows, day_spine
-- Every calendar day of every ad, with that day's rate and whether the reports would take it.
SELECT a.* EXCLUDE (
        id, creative_body, creative_link_caption, creative_link_description, creative_link_title
    ),
    w.* EXCLUDE (batch_id), day AS delivery_day, r.gbp_value,
    IF(a.currency = 'GBP', 1, r.gbp_value) AS rate,
    day > DATE '2019-08-24' AND a.currency IS NOT NULL AND IF(
        a.funding_entity IS NULL,
        a.currency = 'GBP',
        a.funding_entity IN (
            SELECT funding_entity FROM ads GROUP BY funding_entity HAVING sum(spend_upper) > 10000
        )
    ) AS reportable
FROM labelled_ads a
JOIN delivery_windows w ON w.ad_id = a.id
JOIN day_spine ON day BETWEEN delivery_start AND delivery_end
LEFT JOIN exchange_rates r ON r.currency = a.currency AND r.rate_date = day AND r.gbp_value > 0
