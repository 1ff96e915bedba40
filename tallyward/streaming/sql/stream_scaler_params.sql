-- uses: finalize_audit
SELECT measure, count(*) AS row_count, avg(amount) AS mean,
    CASE WHEN min(amount) = max(amount) THEN 1 ELSE stddev_pop(amount) END AS scale
FROM (UNPIVOT finalize_audit ON COLUMNS('_amt$'), paid_total, difference
    INTO NAME measure VALUE amount)
GROUP BY measure
