-- The four ledgers stacked, with normalized text and the key by which names are compared.
WITH stacked AS (
    SELECT 'closing' AS ledger, * FROM closing_ledger
    UNION ALL BY NAME SELECT 'cashbook' AS ledger, * FROM cashbook_ledger
    UNION ALL BY NAME SELECT 'transfer' AS ledger, * FROM transfer_ledger
    UNION ALL BY NAME SELECT 'counter' AS ledger, * FROM counter_ledger
), normalized AS (
    SELECT ledger, entry_id, clinic_id, txn_date, amount, posted_at,
        regexp_replace(
            upper(replace(coalesce(COLUMNS('patient|pay_method|account'), 'nan'), 'ß', 'ss')),
            '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')
    FROM stacked
)
SELECT *,
    regexp_replace(regexp_replace(patient, '[^A-Z\t-\r\x85\p{Z}]', '', 'g'),
        '^[^A-Z]+|[^A-Z]+$', '', 'g') AS match_key
FROM normalized
