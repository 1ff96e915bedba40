-- uses: finalize_audit
SELECT CASE grouping(clinic_id, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'clinic' ELSE 'all' END
        AS scope,
    clinic_id, month_start, count(*) AS row_count,
    count(*) FILTER (audit_label IN ('cleared', 'split_matched')) AS matched,
    count(*) FILTER (audit_label IN ('closed_other_date', 'paid_other_date')) AS other_date,
    count(*) FILTER (audit_label = 'missing_payment') AS missing,
    count(*) FILTER (starts_with(audit_label, 'unrecorded_')) AS unrecorded,
    count(*) FILTER (starts_with(audit_label, 'claimed_')) AS fraud_risk,
    row_count - matched - other_date - missing - unrecorded - fraud_risk AS wrong_amount,
    matched / row_count AS match_rate
FROM (SELECT *, date_trunc('month', txn_date)::DATE AS month_start FROM finalize_audit)
GROUP BY ROLLUP (clinic_id, month_start)
