-- uses: filled_history
WITH measured AS (
    SELECT measure, amount::DECIMAL(24, 4) AS amount
    FROM (UNPIVOT filled_history ON COLUMNS('_amt$'), paid_total, difference
        INTO NAME measure VALUE amount)
), fences AS (
    SELECT measure, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM measured GROUP BY measure
)
SELECT measure, COLUMNS('^q|_fence')::DOUBLE,
    count(*) FILTER (amount NOT BETWEEN lower_fence AND upper_fence) AS outliers
FROM measured JOIN fences USING (measure)
GROUP BY ALL
