-- uses: filled_history
SELECT row_id, pay_method, account,
    (dense_rank() OVER (ORDER BY pay_method) - 1)::INTEGER AS pay_method_code,
    (dense_rank() OVER (ORDER BY account) - 1)::INTEGER AS account_code
FROM filled_history
