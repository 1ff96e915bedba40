-- uses: labelled_rows
SELECT closing_id, cashbook_id, transfer_id, counter_id,
    closed_elsewhere, paid_elsewhere, audit_label
FROM labelled_rows
