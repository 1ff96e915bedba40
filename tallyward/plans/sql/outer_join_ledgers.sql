-- uses: aligned_entries
WITH keyed AS (
    SELECT *, dense_rank() OVER (ORDER BY clinic_id, txn_date, patient) AS visit
    FROM aligned_entries
), joined AS (
    SELECT c.entry_id AS closing_id, a.entry_id AS cashbook_id, t.entry_id AS transfer_id,
        o.entry_id AS counter_id, v.clinic_id, v.txn_date, v.patient, c.pay_method, c.account,
        coalesce(c.amount, 0) AS closing_amt, coalesce(a.amount, 0) AS cashbook_amt,
        coalesce(t.amount, 0) AS transfer_amt, coalesce(o.amount, 0) AS counter_amt
    FROM (SELECT DISTINCT visit, clinic_id, txn_date, patient FROM keyed) v
    LEFT JOIN keyed c ON c.visit = v.visit AND c.ledger = 'closing'
    LEFT JOIN keyed a ON a.visit = v.visit AND a.ledger = 'cashbook'
    LEFT JOIN keyed t ON t.visit = v.visit AND t.ledger = 'transfer'
    LEFT JOIN keyed o ON o.visit = v.visit AND o.ledger = 'counter'
)
SELECT * REPLACE (
        CASE WHEN pay_method NOT IN ('', 'NAN', 'NONE', 'NULL') THEN pay_method
            WHEN transfer_amt > 0 THEN 'TRANSFER'
            WHEN counter_amt > 0 THEN 'TO'
            WHEN cashbook_amt > 0 THEN 'TUNAI'
            ELSE '' END AS pay_method),
    (cashbook_amt::DECIMAL(20, 2) + transfer_amt + counter_amt)::DECIMAL(20, 2) AS paid_total,
    (closing_amt - paid_total)::DECIMAL(20, 2) AS difference,
    (cashbook_amt > 0)::INTEGER + (transfer_amt > 0)::INTEGER + (counter_amt > 0)::INTEGER
        AS channel_count
FROM joined
