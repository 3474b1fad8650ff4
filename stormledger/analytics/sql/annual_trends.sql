-- uses: regional_events
WITH years AS (
    SELECT unnest(generate_series(min(year), max(year)))::INT AS year FROM classified_events WHERE confirmed
),
counts AS (
    SELECT
        region,
        year,
        count(*) FILTER (confirmed) AS confirmed_tornadoes,
        count(*) FILTER (significant) AS significant_tornadoes
    FROM (SELECT year, unnest(['alabama', 'dixie', 'tornado']) AS region FROM years)
    LEFT JOIN regional_events USING (region, year)
    GROUP BY ALL
)
SELECT
    *,
    significant_tornadoes / nullif(confirmed_tornadoes, 0) AS significant_share,
    confirmed_tornadoes - lag(confirmed_tornadoes) OVER (PARTITION BY region ORDER BY year) AS yearly_change,
    IF(count(*) OVER last_ten = 10, avg(confirmed_tornadoes) OVER last_ten, NULL) AS ten_year_mean
FROM counts
WINDOW last_ten AS (PARTITION BY region ORDER BY year ROWS 9 PRECEDING)
