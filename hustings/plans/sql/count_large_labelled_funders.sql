-- uses: count_large_funders
SELECT labelled_rows_count AS funder_count FROM count_large_funders
