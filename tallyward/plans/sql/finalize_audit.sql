-- uses: filled_history
SELECT min(row_id) AS row_id, * EXCLUDE (row_id), count(*) AS copies
FROM filled_history
GROUP BY ALL
