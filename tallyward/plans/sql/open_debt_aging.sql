-- uses: visit_balances
SELECT clinic_id, txn_date, patient, balance, open_amount, settled_date,
    CAST(coalesce(settled_date, last_day) - txn_date AS INTEGER) AS days_open
FROM (
    SELECT *, CAST(least(balance, greatest(owed - credits, 0)) AS DECIMAL(30, 2)) AS open_amount,
        CASE WHEN owed <= credits THEN greatest(txn_date, covered_on) END AS settled_date
    FROM (
        SELECT debt.*, coalesce(max(credit.paid_in), 0) AS credits,
            min(credit.txn_date) FILTER (WHERE credit.paid_in >= debt.owed) AS covered_on
        FROM (
            SELECT *, max(txn_date) OVER (PARTITION BY clinic_id) AS last_day,
                sum(greatest(balance, 0))
                    OVER (PARTITION BY clinic_id, patient ORDER BY txn_date) AS owed
            FROM visit_balances WHERE txn_date IS NOT NULL
        ) debt
        LEFT JOIN (
            SELECT *,
                sum(-balance) OVER (PARTITION BY clinic_id, patient ORDER BY txn_date) AS paid_in
            FROM visit_balances WHERE txn_date IS NOT NULL AND balance < 0
        ) credit ON credit.clinic_id = debt.clinic_id AND credit.patient = debt.patient
        WHERE debt.balance > 0
        GROUP BY ALL
    )
)
