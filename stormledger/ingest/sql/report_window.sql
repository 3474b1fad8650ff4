-- uses: confirmed_cutoff
SELECT
    cutoff,
    coalesce(cutoff + INTERVAL 1 SECOND, TIMESTAMP '2027-01-01') AS window_start,
    TIMESTAMP '2027-01-05' AS window_end
FROM confirmed_cutoff
WHERE window_start < window_end
