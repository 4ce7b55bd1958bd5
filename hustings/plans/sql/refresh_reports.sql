-- uses: daily_totals
SELECT * FROM daily_totals
