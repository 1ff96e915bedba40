-- uses: filled_history
SELECT clinic_id,
    CASE WHEN regexp_matches(pay_method, 'TRANS|TF', 'i') THEN 'transfer'
        WHEN regexp_matches(pay_method, 'TO', 'i') THEN 'counter'
        WHEN regexp_matches(pay_method, 'TUNAI|CASH', 'i') THEN 'cashbook'
        ELSE 'other' END AS claimed,
    count(*) FILTER (channel_count = 1 AND cashbook_amt > 0) AS only_cashbook,
    count(*) FILTER (channel_count = 1 AND transfer_amt > 0) AS only_transfer,
    count(*) FILTER (channel_count = 1 AND counter_amt > 0) AS only_counter,
    count(*) FILTER (channel_count > 1) AS several,
    count(*) FILTER (channel_count = 0) AS unpaid
FROM filled_history
WHERE closing_amt > 0
GROUP BY ALL
