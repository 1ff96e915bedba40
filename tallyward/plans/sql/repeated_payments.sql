-- uses: align_payment_names
SELECT clinic_id, txn_date, patient, amount, count(*) AS entries,
    list_sort(list(DISTINCT channel)) AS channels,
    (sum(amount) - amount)::DECIMAL(30, 2) AS excess
FROM align_payment_names
WHERE amount > 0
GROUP BY clinic_id, txn_date, patient, amount
HAVING count(*) > 1
