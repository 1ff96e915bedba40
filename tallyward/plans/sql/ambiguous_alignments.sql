-- uses: same_day_comparisons
SELECT channel, entry_id, clinic_id, txn_date, payment_name,
    arg_min(closing_name, closing_id) AS chosen_name,
    count(DISTINCT closing_name) AS candidates,
    bool_or(match_rule = 'equal') AND arg_min(match_rule, closing_id) <> 'equal'
        AS exact_passed_over
FROM same_day_comparisons
WHERE match_rule IS NOT NULL
GROUP BY ALL
HAVING candidates > 1
