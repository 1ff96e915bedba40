-- uses: entries
SELECT clinic_id, txn_date, ledger, count(*) AS entries,
    coalesce(sum(amount), 0)::DECIMAL(30, 2) AS total_amount,
    count(*) FILTER (make_timestamp(epoch_us(posted_at))::DATE > txn_date) AS late_entries
FROM entries
GROUP BY ALL
