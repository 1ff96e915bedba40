-- uses: labelled_rows
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY clinic_id, txn_date NULLS LAST, patient,
            closing_id, cashbook_id, transfer_id, counter_id) - 1 AS row_id,
        * EXCLUDE (closing_id, cashbook_id, transfer_id, counter_id,
            closed_elsewhere, paid_elsewhere)
    FROM labelled_rows
), targets AS (
    SELECT audit_label, (row_number() OVER (ORDER BY min(row_id)) - 1)::INTEGER AS target
    FROM numbered GROUP BY audit_label
)
SELECT * FROM numbered JOIN targets USING (audit_label)
