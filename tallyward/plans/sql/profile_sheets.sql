-- uses: sheet_cells
WITH sheets AS (
    SELECT clinic_id, source_file, sheet, max(len(cells))::INTEGER AS width,
        count(*) FILTER (row_no > 1) AS row_count
    FROM sheet_rows GROUP BY ALL
)
SELECT clinic_id, source_file, sheet, position, width, max(cell) FILTER (row_no = 1) AS header,
    row_count, count(cell) FILTER (row_no > 1) AS filled,
    count(cell_date) FILTER (row_no > 1) AS date_cells,
    count(cell_amount) FILTER (row_no > 1) AS amount_cells,
    CASE filled WHEN 0 THEN 'empty' WHEN date_cells THEN 'date' WHEN amount_cells THEN 'amount'
        ELSE 'text' END AS kind
FROM sheet_cells JOIN sheets USING (clinic_id, source_file, sheet)
GROUP BY clinic_id, source_file, sheet, position, width, row_count
