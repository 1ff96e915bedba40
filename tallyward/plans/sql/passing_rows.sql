-- uses: ledger_sheet_rows, validate_sheet_layouts
-- The rows of the sheets whose layout is in order, marked as data or as title, header or footer.
SELECT r.*, CASE r.ledger
    WHEN 'counter' THEN row_no >= 6
    WHEN 'transfer' THEN row_no >= 5 AND from_end > 2
    WHEN 'closing' THEN row_no > 1 AND from_end > 10
    ELSE row_no > 1 END AS is_data
FROM ledger_sheet_rows r JOIN validate_sheet_layouts USING (clinic_id, source_file, sheet)
WHERE status = 'ok'
