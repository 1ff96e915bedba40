-- uses: clean_closing, clean_cashbook, clean_transfer, clean_counter
WITH cleaned AS (
    SELECT row_number() OVER (ORDER BY source_file, sheet, row_no, clinic_id) AS entry_id,
        NULL AS posted_at, *
    FROM (
        SELECT 'closing' AS kind, * FROM clean_closing
        UNION ALL BY NAME SELECT 'cashbook' AS kind, * FROM clean_cashbook
        UNION ALL BY NAME SELECT 'transfer' AS kind, * FROM clean_transfer
        UNION ALL BY NAME SELECT 'counter' AS kind, * FROM clean_counter
    )
),
closing_ledger AS (SELECT * FROM cleaned WHERE kind = 'closing'),
cashbook_ledger AS (SELECT * FROM cleaned WHERE kind = 'cashbook'),
transfer_ledger AS (SELECT * FROM cleaned WHERE kind = 'transfer'),
counter_ledger AS (SELECT * FROM cleaned WHERE kind = 'counter')
SELECT * FROM {{reconcile_ledgers}}
