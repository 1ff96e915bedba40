-- uses: passing_rows
SELECT clinic_id, source_file, sheet, row_no,
    last_value(dates[1] IGNORE NULLS) OVER (
        PARTITION BY clinic_id, source_file, sheet ORDER BY row_no) AS txn_date,
    cells[3] AS patient, amounts[10] AS amount
FROM passing_rows
WHERE ledger = 'counter' AND is_data
QUALIFY cells[3] IS NOT NULL AND cells[10] IS NOT NULL
