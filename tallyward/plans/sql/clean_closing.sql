-- uses: filled_closing_rows
SELECT * EXCLUDE (from_row_no, fate) FROM filled_closing_rows WHERE fate = 'kept'
