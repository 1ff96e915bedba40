-- uses: entries
SELECT ledger, entry_id, patient, match_key, nullif(left(match_key, 1), '') AS initial,
    list_sort(list_distinct(regexp_extract_all(match_key, '[A-Z]{3,}'))) AS tokens
FROM entries
