-- uses: filled_history
WITH fenced AS (
    SELECT row_id, paid_total,
        quantile_cont(paid_total::DECIMAL(24, 4), 0.25) OVER clinic_month AS q1,
        quantile_cont(paid_total::DECIMAL(24, 4), 0.75) OVER clinic_month AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM filled_history
    WINDOW clinic_month AS (PARTITION BY clinic_id, date_trunc('month', txn_date))
)
SELECT row_id, paid_total, low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
    (paid_total NOT BETWEEN low AND high)::INTEGER AS is_outlier
FROM fenced
