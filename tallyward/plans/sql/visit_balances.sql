-- uses: aligned_entries
SELECT clinic_id, txn_date, patient,
    count(*) FILTER (ledger = 'closing') AS bills,
    count(*) FILTER (ledger <> 'closing') AS payments,
    coalesce(sum(amount) FILTER (ledger = 'closing'), 0)::DECIMAL(30, 2) AS billed,
    coalesce(sum(amount) FILTER (ledger <> 'closing'), 0)::DECIMAL(30, 2) AS paid,
    (billed - paid)::DECIMAL(30, 2) AS balance
FROM aligned_entries
GROUP BY clinic_id, txn_date, patient
