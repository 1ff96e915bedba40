-- uses: entries, align_payment_names
-- The bills, and the payments under their aligned names.
SELECT ledger, entry_id, clinic_id, txn_date, patient, amount, pay_method, account
FROM entries WHERE ledger = 'closing'
UNION ALL
SELECT channel, entry_id, clinic_id, txn_date, patient, amount, NULL, NULL FROM align_payment_names
