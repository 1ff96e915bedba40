-- uses: unaligned_labels, labelled_rows
SELECT audit_label, count(*) FILTER (aligned) AS aligned_rows,
    count(*) FILTER (NOT aligned) AS unaligned_rows, aligned_rows - unaligned_rows AS row_change
FROM (
    SELECT audit_label, true AS aligned FROM labelled_rows
    UNION ALL SELECT audit_label, false FROM unaligned_labels
)
GROUP BY audit_label
