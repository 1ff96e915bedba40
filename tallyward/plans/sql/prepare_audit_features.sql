-- uses: finalize_audit, label_mapping, calendar_features, encode_categories
WITH fenced AS (
    SELECT *, quantile_cont(paid_total::DECIMAL(24, 4), 0.25) OVER () AS q1,
        quantile_cont(paid_total::DECIMAL(24, 4), 0.75) OVER () AS q3
    FROM finalize_audit
)
SELECT f.* EXCLUDE (copies, q1, q3), target, day_of_month, weekday, is_weekend,
    (paid_total NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))::INTEGER AS is_outlier,
    pay_method_code, account_code,
    (COLUMNS('.*_amt|paid_total|difference') - avg(COLUMNS('.*_amt|paid_total|difference')) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('.*_amt|paid_total|difference')) OVER (), 0), 1)
        AS "\0_scaled"
FROM fenced f
JOIN label_mapping USING (audit_label)
JOIN calendar_features USING (row_id)
JOIN encode_categories USING (row_id)
