-- uses: entries, similar_name_pairs
WITH RECURSIVE links AS (
    SELECT clinic_id, payment_name AS one, closing_name AS other FROM similar_name_pairs
    UNION SELECT clinic_id, closing_name, payment_name FROM similar_name_pairs
), reachable(clinic_id, patient, member) AS (
    SELECT DISTINCT clinic_id, patient, patient FROM entries
    UNION
    SELECT r.clinic_id, r.patient, l.other
    FROM reachable r JOIN links l ON l.clinic_id = r.clinic_id AND l.one = r.member
)
SELECT clinic_id, patient, min(member) AS cluster_name, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
