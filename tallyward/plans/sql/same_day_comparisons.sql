-- uses: entries, key_comparisons
-- Each payment beside every bill of its clinic and day whose name comes near its own.
SELECT p.ledger AS channel, p.entry_id, p.clinic_id, p.txn_date, p.patient AS payment_name,
    c.entry_id AS closing_id, c.patient AS closing_name, k.*
FROM entries p
JOIN entries c ON p.clinic_id = c.clinic_id AND p.txn_date = c.txn_date
JOIN key_comparisons k ON k.key_a = p.match_key AND k.key_b = c.match_key
WHERE p.ledger <> 'closing' AND c.ledger = 'closing'
