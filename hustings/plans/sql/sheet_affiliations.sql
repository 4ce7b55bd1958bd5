-- uses: resolve_affiliations
-- with: funder_affiliations = import_funder_labels
SELECT * FROM resolve_affiliations
