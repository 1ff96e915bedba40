-- uses: entries
SELECT clinic_id, txn_date, list(patient ORDER BY entry_id) AS patients, count(*) AS entries
FROM entries
WHERE ledger = 'closing' AND txn_date IS NOT NULL
GROUP BY ALL
