-- uses: passing_rows, clean_counter
SELECT c.*, coalesce(list_sum(amounts[4:9]), 0)::DECIMAL(18, 2) AS items_total,
    (coalesce(amount, 0) - items_total)::DECIMAL(18, 2) AS gap
FROM clean_counter c JOIN passing_rows USING (clinic_id, source_file, sheet, row_no)
WHERE gap <> 0
