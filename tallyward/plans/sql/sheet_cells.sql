-- Every cell of every sheet, with its reading as a date and as an amount.
WITH listed AS (
    SELECT clinic_id, source_file, sheet, row_no,
        (generate_subscripts(cells, 1) - 1)::INTEGER AS position, unnest(cells) AS cell
    FROM sheet_rows
), trimmed AS (
    SELECT *, regexp_replace(cell, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS text
    FROM listed
)
SELECT * EXCLUDE (text),
    CASE WHEN regexp_matches(text, '^0000-|/0000$') THEN NULL
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
    END::DATE AS cell_date,
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND abs(try_cast(text AS DECIMAL(38, 20))) < 1000000000000000
        THEN round(try_cast(text AS DECIMAL(38, 20)), 2)
    END::DECIMAL(18, 2) AS cell_amount
FROM trimmed
