-- uses: earlier_facts, daily_facts
SELECT coalesce(e.delivery_day, c.delivery_day) AS delivery_day,
    coalesce(e.affiliation_party, c.affiliation_party) AS affiliation_party,
    coalesce(sum(e.spend_gbp_mid), 0) AS spend_before,
    coalesce(sum(c.spend_gbp_mid), 0) AS spend_after,
    count(*) FILTER (e.ad_id IS NULL) AS ads_added,
    count(*) FILTER (c.ad_id IS NULL) AS ads_removed,
    count(*) FILTER (
        e.ad_id = c.ad_id
        AND abs(coalesce(e.spend_gbp_mid, 0) - coalesce(c.spend_gbp_mid, 0)) > 1e-6
    ) AS ads_restated
FROM earlier_facts e
FULL JOIN daily_facts c ON e.ad_id = c.ad_id AND e.delivery_day = c.delivery_day
    AND e.affiliation_party IS NOT DISTINCT FROM c.affiliation_party
WHERE coalesce(e.delivery_day, c.delivery_day) <= DATE '2019-12-03'
GROUP BY 1, 2
