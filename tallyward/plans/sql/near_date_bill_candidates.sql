-- uses: entries, key_comparisons, align_payment_names
SELECT u.channel, u.entry_id, count(*) OVER (PARTITION BY u.channel, u.entry_id) AS candidates,
    c.entry_id AS closing_id, k.match_rule, (u.txn_date - c.txn_date)::INTEGER AS lag_days
FROM align_payment_names u
JOIN entries p ON p.ledger = u.channel AND p.entry_id = u.entry_id
JOIN key_comparisons k ON k.key_a = p.match_key AND k.match_rule IS NOT NULL
JOIN entries c ON c.ledger = 'closing' AND c.clinic_id = u.clinic_id AND c.match_key = k.key_b
WHERE u.closing_id IS NULL AND abs(u.txn_date - c.txn_date) BETWEEN 1 AND 7
QUALIFY row_number() OVER (
    PARTITION BY u.channel, u.entry_id ORDER BY abs(lag_days), c.txn_date, c.entry_id) = 1
