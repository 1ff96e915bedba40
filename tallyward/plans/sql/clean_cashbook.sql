-- uses: passing_rows, cashbook_payer_names
SELECT clinic_id, source_file, sheet, row_no,
    dates[list_position(header, 'Tanggal Transaksi')] AS txn_date, patient, amounts[6] AS amount
FROM passing_rows
JOIN cashbook_payer_names ON description = cells[list_position(header, 'KETERANGAN')]
WHERE ledger = 'cashbook' AND is_data AND patient IS NOT NULL
