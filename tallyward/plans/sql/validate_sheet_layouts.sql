-- uses: ledger_sheet_rows
SELECT clinic_id, source_file, sheet, ledger, max(len(cells))::INTEGER AS width,
    CASE WHEN ledger = 'counter' AND width <> 10 OR ledger = 'transfer' AND width <> 11
            THEN 'wrong_width'
        WHEN ledger = 'closing' AND NOT coalesce(len(header) > 6 AND header[7] IS NULL
            AND list_has_all(header, ['No.', 'No.Rawat/No.Nota', 'Tanggal', 'Nama Pasien',
                'Jenis/Cara Bayar', 'Akun Closing']), false) THEN 'missing_column'
        WHEN ledger = 'cashbook' AND NOT coalesce(len(header) > 5 AND header[6] IS NULL
            AND list_has_all(header, ['Tanggal Transaksi', 'KETERANGAN']), false)
            THEN 'missing_column'
        WHEN ledger = 'cashbook' AND bool_or(amounts[6] % 1 <> 0) THEN 'fractional_amount'
        ELSE 'ok' END AS status
FROM ledger_sheet_rows
GROUP BY clinic_id, source_file, sheet, ledger, header
