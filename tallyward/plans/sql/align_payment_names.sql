-- uses: entries, same_day_comparisons
WITH first_match AS (
    SELECT channel, entry_id, min(closing_id) AS closing_id,
        arg_min(closing_name, closing_id) AS closing_name
    FROM same_day_comparisons
    WHERE match_rule IS NOT NULL
    GROUP BY ALL
)
SELECT p.ledger AS channel, p.entry_id, clinic_id, txn_date, amount, p.patient AS payment_name,
    coalesce(closing_name, p.patient) AS patient, closing_id
FROM entries p LEFT JOIN first_match m ON p.ledger = m.channel AND p.entry_id = m.entry_id
WHERE p.ledger <> 'closing'
