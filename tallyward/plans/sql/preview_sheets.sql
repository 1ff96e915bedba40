WITH ranked AS (
    SELECT *,
        row_number() OVER (in_sheet ORDER BY row_no) AS from_top,
        row_number() OVER (in_sheet ORDER BY row_no DESC) AS from_end
    FROM sheet_rows
    WHERE row_no > 1
    WINDOW in_sheet AS (PARTITION BY clinic_id, source_file, sheet)
)
SELECT clinic_id, source_file, sheet, 'head' AS side, row_no, cells FROM ranked WHERE from_top <= 5
UNION ALL
SELECT clinic_id, source_file, sheet, 'tail', row_no, cells FROM ranked WHERE from_end <= 5
