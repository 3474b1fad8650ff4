-- uses: standing_events
WITH recent AS (
    SELECT
        file_year, event_id, tor_f_scale,
        release_number = releases AS is_newest,
        to_json(struct_pack(*COLUMNS(* EXCLUDE (file_year, revision, release_number, releases)))) AS fields
    FROM standing_events
    JOIN (SELECT file_year, count(*) AS releases FROM listed_revisions GROUP BY ALL) USING (file_year)
    WHERE releases > 1 AND release_number >= releases - 1
)
SELECT
    file_year,
    event_id,
    CASE WHEN older.fields IS NULL THEN 'added' WHEN newer.fields IS NULL THEN 'removed' ELSE 'changed' END AS change,
    IF(change = 'changed', array_to_string(list_filter(
        json_keys(newer.fields), lambda name: (older.fields ->> name) IS DISTINCT FROM (newer.fields ->> name)
    ), ','), NULL) AS changed_fields,
    older.tor_f_scale AS old_rating,
    newer.tor_f_scale AS new_rating
FROM (SELECT * FROM recent WHERE NOT is_newest) AS older
FULL JOIN (SELECT * FROM recent WHERE is_newest) AS newer USING (file_year, event_id)
WHERE older.fields IS DISTINCT FROM newer.fields
