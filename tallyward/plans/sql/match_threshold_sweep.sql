-- uses: entries, same_day_comparisons
WITH payments AS (
    SELECT unnest([70, 75, 80, 85, 90]) AS threshold_pct, ledger AS channel, entry_id
    FROM entries WHERE ledger <> 'closing'
), matches AS (
    SELECT p.*, s.clinic_id, s.txn_date, s.payment_name, s.closing_name
    FROM payments p
    LEFT JOIN same_day_comparisons s ON p.channel = s.channel AND p.entry_id = s.entry_id
        AND (key_a = key_b OR shares_token OR 200 * matched > threshold_pct * both_lengths)
), pairs AS (
    SELECT threshold_pct, count(DISTINCT (clinic_id, txn_date, payment_name, closing_name))
        FILTER (closing_name IS NOT NULL) AS name_pairs
    FROM matches GROUP BY ALL
), per_payment AS (
    SELECT threshold_pct, channel, entry_id, count(DISTINCT closing_name) AS found
    FROM matches GROUP BY ALL
)
SELECT threshold_pct, name_pairs, count(*) FILTER (found = 0) AS unmatched,
    count(*) FILTER (found = 1) AS single, count(*) FILTER (found > 1) AS ambiguous
FROM per_payment JOIN pairs USING (threshold_pct)
GROUP BY ALL
