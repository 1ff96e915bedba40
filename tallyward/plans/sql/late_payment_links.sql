-- uses: visit_balances
SELECT b.clinic_id, b.txn_date, b.patient, b.billed, p.txn_date AS paid_date, p.paid,
    (p.txn_date - b.txn_date)::INTEGER AS lag_days
FROM visit_balances b
LEFT JOIN visit_balances p ON p.clinic_id = b.clinic_id AND p.patient = b.patient
    AND p.txn_date IS NOT NULL AND p.paid > 0 AND p.billed = 0
WHERE b.txn_date IS NOT NULL AND b.billed > 0 AND b.paid = 0
QUALIFY row_number() OVER (
    PARTITION BY b.clinic_id, b.txn_date, b.patient ORDER BY abs(lag_days), p.txn_date DESC) = 1
