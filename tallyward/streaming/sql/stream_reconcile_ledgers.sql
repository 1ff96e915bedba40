-- uses: labelled_rows
SELECT * EXCLUDE (closed_elsewhere, paid_elsewhere) FROM labelled_rows
