-- uses: sheet_cells
SELECT clinic_id, source_file, sheet, position,
    CASE WHEN cell IS NULL THEN 'Unnamed: ' || position
        WHEN row_number() OVER same_text = 1 THEN cell
        ELSE cell || '.' || (row_number() OVER same_text - 1) END AS column_name
FROM sheet_cells
WHERE row_no = 1
WINDOW same_text AS (PARTITION BY clinic_id, source_file, sheet, cell ORDER BY position)
