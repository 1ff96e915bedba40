-- uses: passing_rows
-- DuckDB has no lookahead, so each step removes one lead-in and puts back what follows it.
WITH RECURSIVE lines AS (
    SELECT DISTINCT cells[list_position(header, 'KETERANGAN')] AS description,
        regexp_replace(description,
            '(a/n\.?|Rajal Kebidanan|Rajal IGD|Poli Anak|Rajal DVE|Vaksin)[\t-\r\x85\p{Z}]*',
            '', 'gi') AS remainder
    FROM passing_rows
    WHERE ledger = 'cashbook' AND is_data AND description IS NOT NULL
), stripped(description, rest) AS (
    SELECT description,
        regexp_replace(remainder, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS rest
    FROM lines
    WHERE remainder <> description AND rest <> ''
    UNION
    SELECT description, regexp_replace(rest,
        '^(?:Ranap Naik Kelas|laboratorium|Imunisasi|Ranap Umum|Poli Bedah|Poli Kulit'
        || '|a[\t-\r\x85\p{Z}]*/[\t-\r\x85\p{Z}]*n\.?|(?:ny|tn)\.?([\t-\r\x85\p{Z}A-Z]|$)'
        || '|an\.?[\t-\r\x85\p{Z}]|[\t-\r\x85\p{Z}]+)', '\1', 'i')
    FROM stripped
)
SELECT description, arg_min(rest, length(rest)) AS patient
FROM lines LEFT JOIN stripped USING (description)
GROUP BY description
