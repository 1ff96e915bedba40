-- uses: sheet_cells, passing_rows, clean_cashbook
SELECT clinic_id, source_file, sheet, row_no, position,
    CASE WHEN ledger = 'counter' AND position = 0
            OR ledger = 'transfer' AND position = 1
            OR ledger = 'closing' AND position = list_position(header, 'Tanggal') - 1
            OR ledger = 'cashbook' AND position = list_position(header, 'Tanggal Transaksi') - 1
            THEN 'date'
        WHEN ledger = 'counter' AND position = 9
            OR ledger = 'transfer' AND position BETWEEN 3 AND 9
            OR ledger = 'closing' AND position = 6
            OR ledger = 'cashbook' AND position = 5
            THEN 'amount' END AS expected,
    cell AS cell_text
FROM passing_rows
JOIN sheet_cells USING (clinic_id, source_file, sheet, row_no)
LEFT JOIN clean_cashbook receipt USING (clinic_id, source_file, sheet, row_no)
WHERE is_data AND cell IS NOT NULL AND (ledger <> 'cashbook' OR receipt.patient IS NOT NULL)
    AND (expected = 'date' AND cell_date IS NULL OR expected = 'amount' AND cell_amount IS NULL)
