-- uses: labelled_rows
SELECT audit_label, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
    count(DISTINCT clinic_id) AS clinics, sum(difference)::DECIMAL(30, 2) AS net_difference,
    row_number() OVER (ORDER BY count(*) DESC, audit_label)::INTEGER AS label_rank
FROM labelled_rows
GROUP BY audit_label
