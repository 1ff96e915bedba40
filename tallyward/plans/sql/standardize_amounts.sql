-- uses: filled_history
SELECT row_id,
    (COLUMNS('.*_amt|paid_total|difference') - avg(COLUMNS('.*_amt|paid_total|difference')) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS('.*_amt|paid_total|difference')) OVER (), 0), 1)
        AS "\0_scaled"
FROM filled_history
