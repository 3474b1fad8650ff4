WITH places AS (
    SELECT upper(trim(COLUMNS(['state', 'cz_name', 'begin_location']), ' '))
    FROM storm_details
    WHERE trim(COLUMNS(['state', 'cz_name', 'begin_location']), ' ') != ''
)
SELECT *, count(*) AS estimated_rows, (SELECT count(*) FROM places) AS total_rows
FROM places
GROUP BY state, cz_name, begin_location
HAVING estimated_rows * 500 >= (SELECT count(*) FROM places)
