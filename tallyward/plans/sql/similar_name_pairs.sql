-- uses: same_day_comparisons
SELECT DISTINCT clinic_id, txn_date, payment_name, closing_name, match_rule,
    CASE WHEN key_a = key_b THEN 1 ELSE 2 * matched / both_lengths END::DOUBLE AS ratio
FROM same_day_comparisons
WHERE match_rule IS NOT NULL
