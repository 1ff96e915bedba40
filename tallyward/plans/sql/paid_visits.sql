-- uses: align_payment_names
SELECT DISTINCT clinic_id, txn_date, patient FROM align_payment_names
