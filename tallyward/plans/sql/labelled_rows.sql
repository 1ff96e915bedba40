-- uses: aligned_entries, outer_join_ledgers
-- The joined rows with their other-date evidence and their audit label.
WITH evidence AS (
    SELECT *,
        EXISTS (
            SELECT 1 FROM aligned_entries e
            WHERE e.ledger = 'closing' AND e.clinic_id = r.clinic_id AND e.patient = r.patient
                AND coalesce(e.txn_date <> r.txn_date, true)
        ) AS closed_elsewhere,
        EXISTS (
            SELECT 1 FROM aligned_entries e
            WHERE e.ledger <> 'closing' AND e.clinic_id = r.clinic_id AND e.patient = r.patient
                AND coalesce(e.txn_date <> r.txn_date, true)
        ) AS paid_elsewhere
    FROM outer_join_ledgers r
)
SELECT *, CASE
    WHEN closing_amt <= 0 AND closed_elsewhere THEN 'closed_other_date'
    WHEN closing_amt <= 0 AND transfer_amt > 0 THEN 'unrecorded_transfer'
    WHEN closing_amt <= 0 AND counter_amt > 0 THEN 'unrecorded_counter'
    WHEN closing_amt <= 0 AND cashbook_amt > 0 THEN 'unrecorded_cash'
    WHEN closing_amt <= 0 THEN 'unrecorded_no_amount'
    WHEN channel_count = 0 AND paid_elsewhere THEN 'paid_other_date'
    WHEN channel_count = 0 THEN 'missing_payment'
    WHEN channel_count > 1 AND difference = 0 THEN 'split_matched'
    WHEN channel_count > 1 AND difference < 0 THEN 'double_input'
    WHEN channel_count > 1 THEN 'split_underpaid'
    WHEN difference < 0 THEN 'overpaid'
    WHEN difference > 0 THEN 'underpaid'
    WHEN regexp_matches(pay_method, 'TRANS|TF') AND transfer_amt <= 0
        THEN 'claimed_transfer_mismatch'
    WHEN contains(pay_method, 'TO') AND counter_amt <= 0 THEN 'claimed_counter_mismatch'
    WHEN regexp_matches(pay_method, 'TUNAI|CASH') AND cashbook_amt <= 0 THEN 'claimed_cash_mismatch'
    ELSE 'cleared' END AS audit_label
FROM evidence
