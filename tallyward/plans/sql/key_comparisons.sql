-- uses: entries
-- Paid and billed keys at most a week apart that share a token or may have a ratio above 70%, with
-- the characters matched by splitting both, again and again, at their longest common substring.
WITH RECURSIVE nearby AS (
    SELECT DISTINCT p.match_key AS key_a, c.match_key AS key_b
    FROM entries p JOIN entries c ON p.clinic_id = c.clinic_id AND abs(p.txn_date - c.txn_date) <= 7
    WHERE p.ledger <> 'closing' AND c.ledger = 'closing'
), compared AS (
    SELECT *, length(key_a) + length(key_b) AS both_lengths,
        left(key_a, 1) = left(key_b, 1) AND list_has_any(
            regexp_extract_all(key_a, '[A-Z]{3,}'), regexp_extract_all(key_b, '[A-Z]{3,}')
        ) AS shares_token
    FROM nearby
    WHERE shares_token OR 0.3 * both_lengths >= levenshtein(
        regexp_replace(key_a, '[^A-Z]', ' ', 'g'), regexp_replace(key_b, '[^A-Z]', ' ', 'g'))
), pieces(key_a, key_b, a, b, found) AS (
    SELECT key_a, key_b, key_a, key_b, 0::BIGINT FROM compared
    UNION ALL
    SELECT key_a, key_b,
        unnest([left(a, strpos(a, common) - 1), substr(a, strpos(a, common) + length(common))]),
        unnest([left(b, strpos(b, common) - 1), substr(b, strpos(b, common) + length(common))]),
        unnest([length(common), 0])
    FROM (
        SELECT *, flatten([
            [substr(a, start, size) FOR start IN range(1, length(a) - size + 2)
                IF contains(b, substr(a, start, size))]
            FOR size IN range(least(length(a), length(b)), 0, -1)
        ])[1] AS common
        FROM pieces
    )
    WHERE common IS NOT NULL
)
SELECT key_a, key_b, both_lengths, shares_token, matched,
    CASE WHEN key_a = key_b THEN 'equal'
        WHEN 10 * matched > 4 * both_lengths THEN 'ratio'
        WHEN shares_token THEN 'token' END AS match_rule
FROM compared
JOIN (SELECT key_a, key_b, sum(found) AS matched FROM pieces GROUP BY ALL) USING (key_a, key_b)
