-- uses: sheet_cells
-- The rows of the ledger sheets, each with its sheet's header and its cells read both ways.
WITH readings AS (
    SELECT clinic_id, source_file, sheet, row_no, list(cell_date ORDER BY position) AS dates,
        list(cell_amount ORDER BY position) AS amounts
    FROM sheet_cells GROUP BY ALL
)
SELECT *,
    CASE WHEN sheet = 'TO' THEN 'counter'
        WHEN sheet = 'TRANSFERAN' THEN 'transfer'
        WHEN sheet = 'PendapatanPerAkunClosing' THEN 'closing'
        WHEN sheet IN ('Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni', 'Juli', 'Agustus',
            'September', 'Oktober', 'November', 'Desember') THEN 'cashbook' END AS ledger,
    first_value(CASE WHEN row_no = 1 THEN cells END) OVER (in_sheet ORDER BY row_no) AS header,
    row_number() OVER (in_sheet ORDER BY row_no DESC) AS from_end
FROM sheet_rows LEFT JOIN readings USING (clinic_id, source_file, sheet, row_no)
WHERE ledger IS NOT NULL
WINDOW in_sheet AS (PARTITION BY clinic_id, source_file, sheet)
