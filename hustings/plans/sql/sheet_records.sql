-- The label sheet's well-formed records of at least four fields, after the header.
WITH records AS (
    SELECT line_no, line,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
        list_transform(raw, lambda f: nullif(IF(f[1] = '"', replace(f[2:-2], '""', '"'), f), ''))
            AS fields
    FROM label_sheet
    WHERE line_no > (SELECT min(line_no) FROM label_sheet)
)
SELECT line_no, fields[2] AS funding_entity, fields[3] AS affiliation_party,
    fields[4] AS affiliation_brexit
FROM records
WHERE array_to_string(raw, ',') = line AND len(fields) >= 4
