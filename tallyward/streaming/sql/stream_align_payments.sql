-- uses: align_payment_names
SELECT * FROM align_payment_names
