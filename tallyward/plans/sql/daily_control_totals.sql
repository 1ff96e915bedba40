-- uses: entries
WITH days AS (
    SELECT clinic_id, txn_date,
        coalesce(sum(amount) FILTER (ledger = 'closing'), 0)::DECIMAL(30, 2) AS closing_total,
        coalesce(sum(amount) FILTER (ledger = 'cashbook'), 0)::DECIMAL(30, 2) AS cashbook_total,
        coalesce(sum(amount) FILTER (ledger = 'transfer'), 0)::DECIMAL(30, 2) AS transfer_total,
        coalesce(sum(amount) FILTER (ledger = 'counter'), 0)::DECIMAL(30, 2) AS counter_total,
        (closing_total - cashbook_total - transfer_total - counter_total)::DECIMAL(30, 2) AS gap
    FROM entries
    GROUP BY clinic_id, txn_date
)
SELECT *, CASE WHEN txn_date IS NOT NULL
    THEN sum(gap) OVER (PARTITION BY clinic_id ORDER BY txn_date NULLS LAST)
    END::DECIMAL(30, 2) AS running_gap
FROM days
