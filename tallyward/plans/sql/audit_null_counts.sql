-- uses: finalize_audit
WITH unfilled AS (
    SELECT count(*) AS rows_before, count(*) - count(COLUMNS(*)) FROM audit_history
), finalized AS (
    SELECT count(*) AS rows_after, count(*) - count(COLUMNS(*)) FROM finalize_audit
)
SELECT column_name, rows_before, nulls_before, rows_after, nulls_after
FROM (UNPIVOT unfilled ON COLUMNS(* EXCLUDE (rows_before)) INTO NAME column_name VALUE nulls_before)
JOIN (UNPIVOT finalized ON COLUMNS(* EXCLUDE (rows_after)) INTO NAME column_name VALUE nulls_after)
    USING (column_name)
