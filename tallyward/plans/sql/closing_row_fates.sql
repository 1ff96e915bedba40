-- uses: passing_rows, filled_closing_rows
SELECT clinic_id, source_file, sheet,
    coalesce(f.fate, CASE WHEN row_no = 1 THEN 'header' ELSE 'footer' END) AS fate,
    count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(30, 2) AS total_amount
FROM passing_rows LEFT JOIN filled_closing_rows f USING (clinic_id, source_file, sheet, row_no)
WHERE ledger = 'closing'
GROUP BY ALL
