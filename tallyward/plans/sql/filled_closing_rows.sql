-- uses: passing_rows
-- The data rows of the billing exports, filled from above, with the rule that removes each.
WITH filled AS (
    SELECT clinic_id, source_file, sheet, row_no,
        last_value(dates[list_position(header, 'Tanggal')] IGNORE NULLS) OVER above AS txn_date,
        regexp_replace(
            last_value(cells[list_position(header, 'Nama Pasien')] IGNORE NULLS) OVER above,
            '^(ny|an|tn|nn)\.[\t-\r\x85\p{Z}]*', '', 'i') AS patient,
        last_value(cells[list_position(header, 'Jenis/Cara Bayar')] IGNORE NULLS) OVER above
            AS pay_method,
        last_value(cells[list_position(header, 'Akun Closing')] IGNORE NULLS) OVER above AS account,
        last_value(CASE WHEN cells[7] IS NOT NULL THEN {'amount': amounts[7], 'row_no': row_no} END
            IGNORE NULLS) OVER above AS written
    FROM passing_rows
    WHERE ledger = 'closing' AND is_data
    WINDOW above AS (PARTITION BY clinic_id, source_file, sheet ORDER BY row_no)
)
SELECT * EXCLUDE (written), written.amount AS amount, written.row_no AS from_row_no,
    CASE WHEN account IN ('2. Piutang BPJS', 'PIUTANG OBAT & BHP') THEN 'receivable'
        WHEN patient = 'x' THEN 'placeholder'
        WHEN contains(pay_method, 'Penjualan Apotek') THEN 'pharmacy'
        ELSE 'kept' END AS fate
FROM filled
