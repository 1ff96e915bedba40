-- uses: aligned_entries
SELECT clinic_id, patient,
    list_sort(list_distinct(list(CASE WHEN ledger = 'closing' THEN txn_date END)))
        AS closing_dates,
    list_sort(list_distinct(list(CASE WHEN ledger <> 'closing' THEN txn_date END)))
        AS payment_dates,
    bool_or(ledger = 'closing' AND txn_date IS NULL) AS undated_closing,
    bool_or(ledger <> 'closing' AND txn_date IS NULL) AS undated_payment
FROM aligned_entries
GROUP BY ALL
