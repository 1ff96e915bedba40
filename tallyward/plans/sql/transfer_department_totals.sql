-- uses: sheet_cells, clean_transfer
SELECT clinic_id, date_trunc('month', txn_date)::DATE AS month_start,
    ['Poli OBGYN', 'Poli DVE', 'Poli Anak', 'IGD', 'Ranap IBU & Bayi', 'Ranap Anak', 'Lainnya']
        [position - 2] AS department,
    count(*) AS payments, sum(cell_amount)::DECIMAL(30, 2) AS total_amount
FROM clean_transfer JOIN sheet_cells USING (clinic_id, source_file, sheet, row_no)
WHERE position BETWEEN 3 AND 9 AND cell_amount IS NOT NULL
GROUP BY ALL
