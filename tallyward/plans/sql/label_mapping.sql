SELECT audit_label, (row_number() OVER (ORDER BY min(row_id)) - 1)::INTEGER AS target,
    min(row_id) AS first_row_id, count(*) AS row_count
FROM audit_history
GROUP BY audit_label
