-- The confirmed feed's rows with empty text as null.
SELECT row_id, file_name, nullif(COLUMNS(* EXCLUDE (row_id, file_name, episode_id)), '')
FROM storm_details
