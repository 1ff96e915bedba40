-- uses: sheet_cells
SELECT clinic_id, source_file, sheet, row_no, position, cell_date,
    strftime(cell_date, '%d-%m-%Y') AS date_text, cell_amount
FROM sheet_cells
WHERE cell_date IS NOT NULL OR cell_amount IS NOT NULL
