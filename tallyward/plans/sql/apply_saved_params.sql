-- uses: finalize_audit, calendar_features
WITH aged AS (
    SELECT *, NOT coalesce(txn_date >= date_trunc('month', max(txn_date) OVER ()), false) AS is_old
    FROM finalize_audit
), fitted AS (
    SELECT *,
        (SELECT quantile_cont(paid_total::DECIMAL(24, 4), 0.25) FROM aged WHERE is_old) AS q1,
        (SELECT quantile_cont(paid_total::DECIMAL(24, 4), 0.75) FROM aged WHERE is_old) AS q3,
        (SELECT list_sort(list(DISTINCT pay_method)) FROM aged WHERE is_old) AS methods,
        (SELECT list_sort(list(DISTINCT account)) FROM aged WHERE is_old) AS accounts
    FROM aged
)
SELECT row_id,
    (COLUMNS('.*_amt|paid_total|difference')
        - avg(COLUMNS('.*_amt|paid_total|difference')) FILTER (is_old) OVER ())
        / coalesce(nullif(
            stddev_pop(COLUMNS('.*_amt|paid_total|difference')) FILTER (is_old) OVER (), 0), 1)
        AS "\0_scaled",
    channel_count, day_of_month, weekday, is_weekend,
    (paid_total NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))::INTEGER AS is_outlier,
    (list_position(methods, pay_method) - 1)::INTEGER AS pay_method_code,
    (list_position(accounts, account) - 1)::INTEGER AS account_code
FROM fitted JOIN calendar_features USING (row_id)
QUALIFY NOT is_old
