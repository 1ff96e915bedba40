-- uses: filled_closing_rows
SELECT clinic_id, source_file, sheet, r.row_no, r.patient, r.amount, r.from_row_no,
    origin.fate <> 'kept' AS from_dropped_row
FROM filled_closing_rows r JOIN filled_closing_rows origin USING (clinic_id, source_file, sheet)
WHERE origin.row_no = r.from_row_no AND r.row_no <> r.from_row_no AND r.fate = 'kept'
