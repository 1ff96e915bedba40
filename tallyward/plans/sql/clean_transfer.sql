-- uses: passing_rows
SELECT clinic_id, source_file, sheet, row_no,
    last_value(dates[2] IGNORE NULLS) OVER (
        PARTITION BY clinic_id, source_file, sheet ORDER BY row_no) AS txn_date,
    cells[3] AS patient, trunc(coalesce(list_sum(amounts[4:10]), 0))::DECIMAL(18, 2) AS amount
FROM passing_rows
WHERE ledger = 'transfer' AND is_data
