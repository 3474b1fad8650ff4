-- Releases with equal values are consecutive exactly when their number and their rank rise together.
-- uses: standing_events
WITH valued AS (
    SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (revision, release_number)))) AS fields FROM standing_events
)
SELECT * EXCLUDE (revision, release_number), min(revision) AS valid_from, max(revision) AS last_held_in
FROM (
    SELECT
        *,
        release_number - rank() OVER (PARTITION BY fields ORDER BY revision) AS run,
        release_number - rank() OVER (PARTITION BY file_year, event_id ORDER BY revision) AS stay
    FROM valued
)
GROUP BY ALL
