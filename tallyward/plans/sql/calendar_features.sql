SELECT row_id, txn_date, day(txn_date)::INTEGER AS day_of_month,
    (isodow(txn_date) - 1)::INTEGER AS weekday,
    coalesce(isodow(txn_date) > 5, false)::INTEGER AS is_weekend
FROM audit_history
