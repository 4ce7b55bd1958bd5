-- uses: daily_totals
-- with: ads = ads_published_after_ingestion
-- with: exchange_rates = refresh_exchange_rates
-- with: funder_affiliations = import_funder_labels
SELECT * FROM daily_totals
