-- The audit history with its missing values filled and its totals derived, repeats included.
WITH filled AS (
    SELECT row_id, clinic_id, txn_date, coalesce(patient, 'TIDAK DIKETAHUI') AS patient,
        CASE WHEN pay_method NOT IN ('', 'nan', 'NAN', 'None', 'NONE') THEN pay_method
            ELSE 'TIDAK DIKETAHUI' END AS pay_method,
        coalesce(account, 'TIDAK DIKETAHUI') AS account, coalesce(COLUMNS('_amt$'), 0), audit_label
    FROM audit_history
)
SELECT * EXCLUDE (audit_label),
    (cashbook_amt::DECIMAL(20, 2) + transfer_amt + counter_amt)::DECIMAL(20, 2) AS paid_total,
    (closing_amt - paid_total)::DECIMAL(20, 2) AS difference,
    (cashbook_amt > 0)::INTEGER + (transfer_amt > 0)::INTEGER + (counter_amt > 0)::INTEGER
        AS channel_count,
    audit_label
FROM filled
