WITH profiles AS (
    SELECT
        rating_code,
        count(*) AS events,
        quantile_cont(path_length_miles, [0.5, 0.9])
            FILTER (path_length_miles > 0 AND isfinite(path_length_miles)) AS lengths,
        quantile_cont(path_width_yards::DOUBLE, 0.5) FILTER (path_width_yards > 0) AS median_width_yards
    FROM stored_events
    WHERE record_status = 'confirmed'
    GROUP BY rating_code
)
SELECT
    rating_code,
    scale_system,
    coalesce(events, 0) AS tornadoes,
    tornadoes / sum(events) OVER (PARTITION BY scale_system) AS share_of_scale,
    lengths[1] AS median_length_miles,
    lengths[2] AS p90_length_miles,
    median_width_yards
FROM intensity_ratings
LEFT JOIN profiles USING (rating_code)
