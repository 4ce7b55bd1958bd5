-- uses: sheet_records, check_domains
SELECT * FROM sheet_records ANTI JOIN check_domains USING (line_no)
