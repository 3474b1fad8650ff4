-- uses: loaded_rows
SELECT * EXCLUDE (row_id, file_name, occurred_at_utc) FROM loaded_rows
