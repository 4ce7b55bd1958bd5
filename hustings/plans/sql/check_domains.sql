-- uses: sheet_records
SELECT * FROM sheet_records
WHERE affiliation_brexit NOT IN ('leave', 'remain', 'neutral')
    OR affiliation_party
        NOT IN ('conservative', 'labour', 'libdem', 'green', 'brexit', 'snp', 'plaid')
