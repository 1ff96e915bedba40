-- uses: visit_balances
SELECT clinic_id, date_trunc('month', txn_date)::DATE AS month_start,
    row_number() OVER (PARTITION BY clinic_id, date_trunc('month', txn_date)
        ORDER BY balance DESC, txn_date, patient)::INTEGER AS shortfall_rank,
    txn_date, patient, billed, paid, balance
FROM visit_balances
WHERE txn_date IS NOT NULL AND balance > 0
QUALIFY shortfall_rank <= 10
