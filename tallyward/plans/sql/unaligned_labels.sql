-- The audit labels that result if every payment keeps its own name.
WITH aligned_entries AS (SELECT * FROM {{entries}})
SELECT audit_label FROM {{labelled_rows}}
