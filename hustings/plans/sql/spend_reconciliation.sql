-- uses: labelled_ads, delivery_windows, day_spine
WITH judged AS (
    SELECT id, currency, delivery_start, days_running, coalesce(mean_spend, 0) AS amount,
        CASE
            WHEN days_running IS NULL OR days_running < 1 THEN 'no_window'
            WHEN currency IS NULL THEN 'no_currency'
            WHEN funding_entity IS NOT NULL
                AND coalesce(sum(spend_upper) OVER (PARTITION BY funding_entity), 0) <= 10000
                THEN 'small_funder'
            WHEN funding_entity IS NULL AND currency != 'GBP' THEN 'unnamed_foreign'
        END AS outcome
    FROM labelled_ads
    JOIN delivery_windows ON ad_id = id
), days AS (
    SELECT *, delivery_start + CAST(unnest(range(days_running)) AS INTEGER) AS day
    FROM judged
    WHERE outcome IS NULL
), parts AS (
    SELECT id, currency, outcome, amount FROM judged WHERE outcome IS NOT NULL
    UNION ALL
    SELECT id, d.currency,
        CASE
            WHEN day <= DATE '2019-08-24' THEN 'before_cutoff'
            WHEN day NOT IN (SELECT day FROM day_spine) THEN 'past_calendar'
            WHEN d.currency != 'GBP' AND gbp_value IS NULL THEN 'no_rate'
            ELSE 'reported'
        END,
        amount / days_running
    FROM days d
    LEFT JOIN exchange_rates r ON r.currency = d.currency AND rate_date = day AND gbp_value > 0
)
SELECT currency, outcome, count(DISTINCT id) AS ad_count, sum(amount) AS spend
FROM parts
GROUP BY ALL
