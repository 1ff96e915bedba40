-- uses: outer_join_ledgers, visit_balances
SELECT r.clinic_id, r.txn_date, r.patient,
    count(DISTINCT closing_id) AS closing_entries, count(DISTINCT cashbook_id) AS cashbook_entries,
    count(DISTINCT transfer_id) AS transfer_entries, count(DISTINCT counter_id) AS counter_entries,
    count(*) AS audit_rows,
    (sum(closing_amt) - min(billed))::DECIMAL(30, 2) AS billed_excess,
    (sum(paid_total) - min(paid))::DECIMAL(30, 2) AS paid_excess
FROM outer_join_ledgers r
JOIN visit_balances v ON r.clinic_id = v.clinic_id AND r.patient = v.patient
    AND r.txn_date IS NOT DISTINCT FROM v.txn_date
GROUP BY ALL
HAVING audit_rows > 1
